SELECT if(c.is_weekday AND snapshot_at::time > TIME '06:25:00', c.day, previous.day) AS trading_date, emsx_sequence,
       min(snapshot_at) AS first_seen, max(snapshot_at) AS last_seen, count(DISTINCT snapshot_at) AS snapshot_count
FROM blotter_snapshots
JOIN calendar_days c ON c.day = snapshot_at::date
JOIN weekdays previous ON previous.number = c.before
GROUP BY ALL

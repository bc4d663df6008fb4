-- Both settlement conventions for every market on every date with an order or a ticket.
WITH starts AS (
    SELECT trade_date, market, through,
           through + CASE market WHEN 'CN' THEN 0 WHEN 'IN' THEN 1 WHEN 'PH' THEN 3 WHEN 'NO' THEN NULL ELSE 2 END AS start
    FROM (SELECT trade_date FROM live_orders UNION SELECT trade_date FROM manual_tickets)
    JOIN calendar_days ON day = trade_date,
         (SELECT market FROM live_orders UNION SELECT country_exchange FROM traded_lines UNION SELECT 'HK')),
closed AS (
    SELECT DISTINCT s.trade_date, s.market, h.ref_date AS holiday
    FROM starts s
    JOIN weekdays horizon ON horizon.number = s.through + 10
    JOIN ref_data h ON h.ref_kind = 'holiday' AND replace(h.market, 'CN_A', 'CN') = s.market
                   AND h.ref_date > s.trade_date AND h.ref_date < horizon.day),
tried AS (
    SELECT s.trade_date, s.market, w.day, w.number - s.start AS moves,
           count(*) FILTER (holiday <= w.day) AS passed, count(*) FILTER (holiday = w.day) AS is_closed
    FROM starts s
    JOIN weekdays w ON w.number BETWEEN s.start AND s.start + 20
    LEFT JOIN closed USING (trade_date, market)
    GROUP BY ALL)
SELECT trade_date, market, min(day) FILTER (passed <= moves) AS counted_date, min(day) FILTER (is_closed = 0) AS rolled_date
FROM tried GROUP BY ALL

WITH markets (emsx_exchange, market, minutes) AS (VALUES
    ('NZ', 'NZ', 970), ('AU', 'AU', 970), ('TT', 'TW', 970), ('JP', 'JP', 970), ('KS', 'KR', 970),
    ('C1', 'CN', 1270), ('C2', 'CN', 1270), ('CH', 'CN', 1270), ('HK', 'HK', 1270), ('IS', 'IN', 1270),
    ('TB', 'TH', 1270), ('IJ', 'ID', 1270), ('SP', 'SG', 1270), ('MK', 'MY', 1270), ('PM', 'PH', 1270),
    ('NO', 'NO', 1750), ('US', 'US', 1845)),
times AS (SELECT DISTINCT snapshot_at FROM blotter_snapshots),
chosen AS (
    SELECT trade_date, emsx_exchange, market, max(snapshot_at) AS snapshot_at
    FROM (SELECT DISTINCT snapshot_at::date AS trade_date FROM times WHERE isodow(snapshot_at) <= 5), markets, times
    WHERE snapshot_at >= trade_date AND snapshot_at < trade_date + to_minutes(minutes)
    GROUP BY ALL)
SELECT DISTINCT ON (trade_date, emsx_sequence) *
FROM chosen JOIN blotter_snapshots USING (emsx_exchange, snapshot_at)
WHERE msg_sub_type = 'O'
ORDER BY snapshot_at DESC

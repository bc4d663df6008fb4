-- Shares are counted in ten-thousandths, as whole numbers.
WITH legs AS (
    SELECT l.*, (emsx_amount * 10000)::hugeint AS size, (requested * 10000)::hugeint AS asked,
           sum(asked) OVER (PARTITION BY trade_date, emsx_sequence) AS all_asked, lot_size::hugeint * 10000 AS lot
    FROM explode_allocations l
    JOIN live_orders USING (trade_date, emsx_sequence)
    JOIN enrich_orders USING (trade_date, emsx_sequence)
    WHERE is_split),
based AS (
    SELECT *, if(all_asked = size, asked, asked * size // all_asked // lot * lot) AS base
    FROM legs WHERE size >= 0 AND (all_asked = size OR all_asked > 0 AND lot > 0))
SELECT trade_date, emsx_sequence, leg_no, fund, requested,
       ((base + if(row_number() OVER (o ORDER BY asked * size - base * all_asked DESC, base DESC, leg_no) = 1,
                   size - sum(base) OVER o, 0))::decimal(30, 0) * 0.0001)::decimal(20, 4) AS shares
FROM based
WINDOW o AS (PARTITION BY trade_date, emsx_sequence)

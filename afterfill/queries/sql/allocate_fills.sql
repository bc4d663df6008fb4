WITH based AS (
    SELECT l.*, emsx_day_fill AS fill,
           if(fill = emsx_amount, shares,
              ((shares * 10000)::hugeint * (fill * 10000)::hugeint // (emsx_amount * 10000)::hugeint
               // 10000 // lot_size * lot_size)::decimal(20, 4)) AS base
    FROM rescale_allocations l
    JOIN live_orders USING (trade_date, emsx_sequence)
    JOIN enrich_orders USING (trade_date, emsx_sequence)
    WHERE fill = emsx_amount OR fill >= 0 AND fill < emsx_amount AND lot_size > 0),
queued AS (
    SELECT *, fill - sum(base) OVER o AS rest,
           sum(shares - base) OVER (o ORDER BY shares - base DESC, base, shares DESC, fund, leg_no) AS room_so_far
    FROM based
    WINDOW o AS (PARTITION BY trade_date, emsx_sequence))
SELECT trade_date, emsx_sequence, leg_no, fund, shares,
       greatest(base, shares - greatest(room_so_far - rest, 0))::decimal(20, 4) AS filled
FROM queued

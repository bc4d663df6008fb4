SELECT trade_date, emsx_sequence, leg_no, l.fund, if(is_split, f.shares, emsx_amount) AS shares,
       if(is_split, f.filled, emsx_day_fill) AS filled, allocation, o.market, prime, exec_broker, side, trader, ticker,
       z_bb_code, z_sedol, name, currency, multiplier, fx, emsx_day_avg_price AS price, emsx_cfd_flag AS swap,
       emsx_basket_name AS basket, emsx_notes AS notes, emsx_date,
       if(is_split, f.filled, emsx_day_fill) * emsx_day_avg_price * multiplier AS principal
FROM explode_allocations l
LEFT JOIN allocate_fills f USING (trade_date, emsx_sequence, leg_no)
JOIN live_orders o USING (trade_date, emsx_sequence)
JOIN decode_orders USING (trade_date, emsx_sequence)
JOIN enrich_orders USING (trade_date, emsx_sequence)
WHERE NOT is_split OR f.shares IS NOT NULL

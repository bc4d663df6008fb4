SELECT trade_date, emsx_sequence, emsx_ticker AS ticker,
       if(own.line_id IS NULL, future.z_bb_code, own.z_bb_code) AS z_bb_code, line.z_sedol, own.sec_name AS name,
       line.currency, line.lot_size, coalesce(future.multiplier, 1) AS multiplier,
       if(line.currency = 'USD', 1, r.fx) AS fx
FROM live_orders
LEFT JOIN first_listings own ON own.bb_code_traded = emsx_ticker
LEFT JOIN (SELECT DISTINCT ON (bb_code_traded) * FROM traded_lines WHERE line_kind = 'future' ORDER BY line_id) future
  ON future.bb_code_traded = emsx_ticker
LEFT JOIN first_listings line ON line.bb_code_traded = coalesce(own.bb_code_traded, future.z_bb_code)
LEFT JOIN fx_by_day r ON r.day = trade_date AND r.currency = line.currency

SELECT trade_date, emsx_sequence, leg_no, fund, ticker, exec_broker, side, filled AS quantity, price,
       if(t.prime = 'GS' AND swap = 'N' AND ticker NOT LIKE '%=%', 'GSI', t.prime) AS prime,
       replace(t.prime, 'GSI', 'GS') AS strategy, swap, 'MKT' AS order_type, notes, 'DAY' AS tif
FROM allocated_trades t
WHERE filled > 0 AND fund IN (SELECT fund FROM fund_accounts)

SELECT trade_date, emsx_sequence, leg_no, fund, account,
       MAP {'B': 'BY', 'S': 'SL', 'H': 'SS', 'C': 'CS'}[side] AS transaction_type, emsx_sedol AS product_id,
       string_split(ticker, ' ')[1] AS description, exec_broker, t.emsx_date::varchar AS order_date,
       strftime(s.settle_date, '%Y%m%d') AS settle_date, filled AS quantity, price, currency, commission, fee, net_amount
FROM trade_charges
JOIN allocated_trades t USING (trade_date, emsx_sequence, leg_no)
JOIN live_orders USING (trade_date, emsx_sequence)
JOIN settlement_dates s USING (trade_date, emsx_sequence)
JOIN (SELECT fund, min(account) AS account FROM fund_accounts
      WHERE broker = 'BOAML' AND account_role = 'physical' GROUP BY fund) USING (fund)
WHERE card_broker = 'BOAML' AND swap LIKE 'N%'

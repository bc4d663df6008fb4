SELECT feed_variant, trade_date, emsx_sequence, leg_no, fund, account, strftime(trade_date, '%m/%d/%y') AS date_text,
       MAP {'B': 'Buy', 'S': 'Sell', 'H': 'SellShort', 'C': 'BuyToCover'}[side] AS transaction_type, ticker,
       if(feed_variant = 'filled', filled, shares) AS quantity, currency, price,
       if(feed_variant = 'filled' OR swap = 'Y', 'USD', currency) AS settle_currency,
       if(feed_variant = 'ordered' AND swap = 'Y', emsx_ts_ordnum, NULL) AS trs_id
FROM allocated_trades t
JOIN live_orders USING (trade_date, emsx_sequence)
JOIN (SELECT fund, min(account) AS account FROM fund_accounts WHERE account_role = 'intraday' GROUP BY fund) USING (fund),
     (VALUES ('filled'), ('ordered')) variants (feed_variant)
WHERE t.emsx_date::varchar = strftime(trade_date, '%Y%m%d')

SELECT trade_date, emsx_sequence, leg_no, market, fund, account, date_text, transaction_type, ticker, quantity,
       currency, price, settle_currency
FROM feed_intraday JOIN live_orders USING (trade_date, emsx_sequence)
WHERE feed_variant = 'filled'

SELECT fund, as_of, prime, sum(accrued_fin + cash_local)::decimal(20, 4) AS amount, count(*) AS ticket_count
FROM cash_tickets
JOIN (SELECT DISTINCT holding_date AS as_of FROM book_holdings) ON trade_date <= as_of AND as_of < date_settle
WHERE event_name = 'close trade' AND currency = 'USD'
GROUP BY ALL

SELECT fund, activity_date, lot_count, cash_count, usd_cash, ticket_count
FROM (SELECT fund, holding_date AS activity_date, count(*) AS lot_count FROM book_holdings GROUP BY ALL)
FULL JOIN (SELECT fund, date_settle AS activity_date, count(*) AS cash_count,
                  coalesce(sum(if(currency = 'USD', cash_local, 0)), 0)::decimal(20, 4) AS usd_cash
           FROM cash_tickets GROUP BY ALL) USING (fund, activity_date)
FULL JOIN (SELECT portfolio AS fund, trade_date AS activity_date, count(*) AS ticket_count
           FROM manual_tickets GROUP BY ALL) USING (fund, activity_date)
WHERE fund IS NOT NULL AND activity_date IS NOT NULL

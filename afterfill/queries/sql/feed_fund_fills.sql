SELECT trade_date, 'ORDER' AS origin, emsx_sequence AS origin_id, leg_no, fund, swap,
       replace(ticker, ' Equity', '') AS ticker, name, side, filled AS quantity, price, exec_broker, prime,
       counted_date AS settle_date, 'OA' AS entry_type, principal AS net_amount, principal AS settle_total, basket,
       trader, notes, allocation
FROM allocated_trades JOIN settlement_dates USING (trade_date, emsx_sequence)
WHERE filled > 0 AND fund IN (SELECT fund FROM fund_accounts)
UNION ALL
SELECT trade_date, 'TICKET', ticket_id, 1, fund, swap, if(ticker LIKE '% Curncy%', NULL, replace(ticker, ' Equity', '')),
       name, side, quantity, price, exec_broker, prime, settle_date, entry_type,
       quantity * if(ticker LIKE '% Curncy%', 1, price), quantity * price, 'ticket', trader,
       strftime(entered_at, 'ticket-ts%Y-%m-%d %H:%M:%S'), fund || ':' || trunc(quantity)::bigint
FROM clean_manual_tickets
WHERE fund IN (SELECT fund FROM fund_accounts)

WITH fills AS (
    SELECT trade_date, 'ORDER' AS origin, emsx_sequence AS origin_id, leg_no, fund, emsx_sequence::varchar AS order_id,
           false AS is_forward, ticker, swap, side, filled AS quantity, price, principal, currency, market
    FROM allocated_trades WHERE filled > 0
    UNION ALL
    SELECT trade_date, 'TICKET', ticket_id, 1, fund,
           strftime(trade_date, '%Y%m%d')
               || printf('%03d', row_number() OVER (PARTITION BY fund, trade_date ORDER BY ticket_id) - 1),
           short_notes LIKE '%FWD%', ticker, swap, side, quantity, price, quantity * price, currency,
           coalesce(country_exchange, 'HK')
    FROM clean_manual_tickets LEFT JOIN first_listings ON bb_code_traded = ticker)
SELECT f.trade_date, origin, origin_id, leg_no, fund, order_id,
       CASE WHEN is_forward THEN 'FWDFX' WHEN ticker LIKE '%=%' THEN 'FUT' WHEN swap = 'Y' THEN 'EQSWAP' ELSE 'CS' END
           AS security_type,
       f.currency, MAP {'B': 'B', 'S': 'SS', 'H': 'SS', 'C': 'BC'}[side] AS side_code, ticker, quantity, price,
       rolled_date AS settle_date, if(f.currency = 'USD', 1, x.fx) AS fx, principal * rate AS commission,
       principal * CASE WHEN side = 'B' THEN fees_buy WHEN side IN ('S', 'H', 'C') THEN fees_sell END AS fee,
       if(swap = 'Y', 'USD', coalesce(f.currency, 'USD')) AS settle_currency
FROM fills f
LEFT JOIN due_dates USING (trade_date, market)
LEFT JOIN fx_by_day x ON x.day = f.trade_date AND x.currency = f.currency
LEFT JOIN rates_by_day r ON r.trade_date = f.trade_date AND r.market = f.market AND r.broker = 'GS'
WHERE fund IN (SELECT fund FROM fund_accounts)

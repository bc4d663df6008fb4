SELECT t.trade_date, emsx_sequence, leg_no, card_broker, principal, principal * rate AS commission,
       principal * CASE WHEN side IN ('B', 'C') THEN fees_buy WHEN side IN ('S', 'H') THEN fees_sell END AS fee,
       if(side IN ('B', 'C'), principal + commission + fee, principal - commission - fee) AS net_amount
FROM allocated_trades t
LEFT JOIN prime_names USING (prime)
LEFT JOIN rates_by_day r ON r.trade_date = t.trade_date AND r.market = t.market AND r.broker = card_broker
WHERE filled > 0

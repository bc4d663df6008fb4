-- The stock rates of the card in force on every date with an order or a ticket.
SELECT DISTINCT ON (trade_date, market, broker) trade_date, market, broker, commission AS rate, fees_buy, fees_sell
FROM (SELECT trade_date FROM live_orders UNION SELECT trade_date FROM manual_tickets) d
JOIN ref_data ON ref_date = (SELECT max(c.ref_date) FROM ref_data c
                             WHERE c.ref_kind = 'rate_card' AND c.ref_date <= d.trade_date)
WHERE ref_kind = 'rate_card' AND account = 'DEFAULT' AND product = 'stock'
ORDER BY ref_id

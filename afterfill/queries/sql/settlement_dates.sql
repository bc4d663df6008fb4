SELECT trade_date, emsx_sequence, o.market, counted_date, rolled_date, coalesce(date_settle, counted_date) AS settle_date
FROM decode_orders o
JOIN enrich_orders USING (trade_date, emsx_sequence)
LEFT JOIN due_dates USING (trade_date, market)
LEFT JOIN prime_names USING (prime)
LEFT JOIN (SELECT DISTINCT ON (ref_date, sedol, broker) * FROM ref_data WHERE ref_kind = 'confirmed' ORDER BY ref_id) c
  ON c.ref_date = trade_date AND c.sedol = z_sedol AND c.broker = card_broker

SELECT DISTINCT ON (match_text) match_text AS prime, broker AS card_broker
FROM ref_data WHERE ref_kind = 'prime_alias' ORDER BY ref_id

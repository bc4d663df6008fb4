WITH sides (word, code) AS (VALUES ('BUY', 'B'), ('SELL', 'S'), ('SHRT', 'H'), ('SHORT', 'H'), ('COVR', 'C'), ('COVER', 'C'))
SELECT trade_date, emsx_sequence, o.market, coalesce(emsx_account, emsx_port_name) AS account,
       coalesce(note[1], emsx_broker) AS prime,
       if(len(note) > 1, note[2], coalesce(emsx_custom_note4, coded.broker, emsx_broker)) AS exec_broker,
       if(len(note) > 1, piped.code, coalesce(noted.code, entered.code)) AS side, note[4] AS trader
FROM (SELECT *, string_split(emsx_custom_note2, '|') AS note FROM live_orders) o
LEFT JOIN (SELECT DISTINCT ON (match_text) * FROM ref_data WHERE ref_kind = 'broker_code' ORDER BY ref_id) coded
  ON match_text = emsx_broker
LEFT JOIN sides piped ON piped.word = note[3]
LEFT JOIN sides noted ON noted.word = emsx_custom_note3
LEFT JOIN sides entered ON entered.word = emsx_side

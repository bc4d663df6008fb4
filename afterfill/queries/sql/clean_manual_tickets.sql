SELECT ticket_id, trade_date, portfolio AS fund,
       if(bb_code LIKE '% %', regexp_extract(bb_code, '(?s).* ') || upper(regexp_extract(bb_code, '[^ ]*$')[1])
                              || lower(regexp_extract(bb_code, '[^ ]*$')[2:]), bb_code) AS ticker,
       long_desc AS name, trade_action AS side, cfd AS swap, quantity, price, broker AS exec_broker,
       prime_broker AS prime, settle_date, short_notes, ticket_type AS entry_type, request_ip AS trader, entered_at
FROM (SELECT ticket_id, trade_date, quantity, price, entered_at,
             trim(replace(COLUMNS(* EXCLUDE (ticket_id, trade_date, quantity, price, entered_at)), E'\r\n', ''))
      FROM manual_tickets)
JOIN clean_dates USING (ticket_id)

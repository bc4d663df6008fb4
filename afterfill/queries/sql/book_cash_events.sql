SELECT cash_id, fund, prime, 'UNWIND' AS event_kind, bb_code AS ticker, trade_date, NULL::date AS ex_date,
       date_settle AS settle_date, (coalesce(cash_local, 0) + coalesce(accrued_fin, 0))::decimal(20, 4) AS amount
FROM cash_tickets
WHERE prime IN ('GS', 'BOAML', 'UBS', 'JPM', 'MS') AND bb_code IS NOT NULL AND date_settle IS NOT NULL
  AND event_name = 'close trade' AND on_swap = 'SWAP' AND trade_date IS NOT NULL
UNION ALL
SELECT cash_id, fund, prime, 'DIVIDEND', bb_code, trade_date, date_trade_entry, date_settle, coalesce(cash_local, 0)
FROM cash_tickets
WHERE prime IN ('GS', 'BOAML', 'UBS', 'JPM', 'MS') AND bb_code IS NOT NULL AND date_settle IS NOT NULL
  AND event_name = 'cash dividend' AND currency = 'USD'

SELECT cash_id, t.currency,
       (SELECT max(ref_date) FROM ref_data WHERE ref_kind = 'fx' AND ref_date <= t.trade_date) AS rate_date,
       if(t.currency = 'USD', 1, r.fx) AS fx, cash_local / nullif(if(t.currency = 'USD', 1, r.fx), 0) AS cash_usd
FROM cash_tickets t
LEFT JOIN fx_by_day r ON r.day = t.trade_date AND r.currency = t.currency

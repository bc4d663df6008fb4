WITH listed AS (
    SELECT *, regexp_replace(bb_code_traded, ' Equity$', '') AS ticker
    FROM traded_lines WHERE line_kind = 'listing'),
offers (id_type, security_id, ticker, place) AS (
    SELECT 'RIC', CASE WHEN ticker LIKE '%/F TB%' THEN regexp_replace(ric, '\.BK.*', '_f.BK')
                       WHEN ticker LIKE '%-R TB%' THEN regexp_replace(ric, '\.BK.*', '_n.BK') ELSE ric END,
           ticker, line_id FROM listed
    UNION ALL SELECT 'ISIN', isin, ticker, line_id FROM listed
    UNION ALL SELECT 'SEDOL', sedol_traded, ticker, line_id FROM listed
    UNION ALL SELECT 'OVERRIDE', match_text, bb_code, ref_id FROM ref_data WHERE ref_kind = 'id_override')
SELECT id_type, security_id, arg_min(ticker, place) AS ticker, count(DISTINCT offers.ticker) AS candidates
FROM offers WHERE security_id IS NOT NULL AND offers.ticker IS NOT NULL GROUP BY ALL

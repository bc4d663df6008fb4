SELECT bb_code, as_of,
       coalesce(first(multiplier ORDER BY last_date, multiplier) FILTER (last_date >= as_of),
                first(multiplier ORDER BY last_date DESC, multiplier)) AS multiplier
FROM (SELECT bb_code, multiplier, last_date FROM futures_contracts
      UNION ALL SELECT regexp_replace(bb_code_traded, ' Equity$', ''), multiplier, 'infinity'::date
                FROM traded_lines WHERE line_kind = 'future') seen,
     (SELECT DISTINCT map_date AS as_of FROM futures_history)
WHERE bb_code IS NOT NULL AND seen.multiplier IS NOT NULL
GROUP BY ALL

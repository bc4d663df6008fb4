WITH live AS (
    SELECT * FROM (SELECT * FROM master_rows WHERE change_date IS NULL
                   QUALIFY bb_code IS NULL OR master_id = min(master_id) OVER (PARTITION BY bb_code))
    QUALIFY sedol IS NULL OR master_id = min(master_id) OVER (PARTITION BY sedol)),
pairs (master_id, priority, ticker, line_sedol, parent) AS (
    SELECT master_id, 1, bb_code, sedol_hist_0, bb_code FROM live
    UNION ALL SELECT master_id, 2, bb_code_long, sedol_long, bb_code FROM live
    UNION ALL SELECT master_id, 3, bb_code_short, sedol_short, bb_code FROM live
    UNION ALL SELECT master_id, 4, bb_code_long_alt, sedol_long_alt, bb_code FROM live
    UNION ALL SELECT master_id, 5, bb_code_short_alt, sedol_short_alt, bb_code FROM live
    UNION ALL SELECT master_id, 6, bb_code_short, sedol_hist_0, bb_code_short FROM live
              WHERE country_exchange = 'IN' AND bb_code_short IS NOT NULL)
SELECT master_id, priority, replace(ticker, ' Equity', '') AS bb_code, line_sedol AS sedol, isin, fs_id_r,
       sedol_hist_0 AS z_sedol, regexp_replace(replace(parent, ' Equity', ''), '=.*', '= IS') AS z_bb_code
FROM pairs JOIN live USING (master_id)
WHERE ticker IS NOT NULL OR line_sedol IS NOT NULL

WITH trimmed AS (
    SELECT emsx_ticker, emsx_sedol, emsx_isin, count(*) AS row_count,
           [if(trim(x) IN ('', 'nan', 'NULL', 'NO_ID', '@NA', '#N/A', 'Inf', '-Inf'), NULL, trim(x))
            FOR x IN [emsx_ticker, emsx_sedol, emsx_isin]] AS ids
    FROM blotter_snapshots GROUP BY emsx_ticker, emsx_sedol, emsx_isin),
worded AS (SELECT *, string_split_regex(regexp_replace(ids[1], '(?i) +equity$', ''), ' +') AS w FROM trimmed)
SELECT emsx_ticker, emsx_sedol, emsx_isin,
       w[1] || coalesce(' ' || CASE WHEN w[1] LIKE '%=%' OR w[2] = 'Corp' THEN w[2]
                                    WHEN regexp_full_match(upper(w[2]), 'J[TMSFIJEWU]') THEN 'JP'
                                    WHEN upper(w[2]) IN ('IS', 'IB') THEN 'IN'
                                    WHEN upper(w[2]) IN ('AT', 'AH') THEN 'AU'
                                    WHEN upper(w[2]) IN ('KP', 'KQ') THEN 'KS'
                                    WHEN upper(w[2]) IN ('CG', 'CS') THEN 'CH' ELSE upper(w[2]) END, '') AS bb_code,
       regexp_replace(bb_code, '=.*', '= IS') AS generic_code,
       if(regexp_full_match(ids[2], '[^_]{7}'), ids[2][:6], ids[2]) AS sedol, ids[3] AS isin, row_count
FROM worded

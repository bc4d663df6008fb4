SELECT sedol,
       CASE WHEN sedol[1] = '_' THEN sedol
            WHEN regexp_full_match(sedol, '[0-9B-DF-HJ-NP-TV-Z]{6}') THEN sedol || (10 - list_sum(
                [(strpos('123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', sedol[i])) * [1, 3, 1, 7, 3, 9][i]
                 FOR i IN range(1, 7)]) % 10) % 10 END AS sedol7,
       sedol7 IS NOT NULL AS is_valid
FROM (SELECT sedol FROM clean_identifiers
      UNION SELECT sedol FROM master_rows
      UNION SELECT sedol_traded FROM traded_lines)
WHERE sedol IS NOT NULL

SELECT file_path, p[1] AS fund, try_strptime(p[2], '%Y%m%d')::date AS report_date, p[3] AS broker,
       p[4] AS file_name, split_part(p[4], '.', 1) AS kind, modified_at, file_size
FROM (SELECT *, string_split(file_path, '/') AS p FROM report_files)
WHERE len(p) = 4 AND regexp_full_match(p[2], '[0-9]{8}') AND report_date IS NOT NULL

WITH dates AS (SELECT DISTINCT holding_date AS as_of FROM book_holdings),
changed AS (
    SELECT * FROM (SELECT * FROM dates JOIN master_rows ON change_date > as_of
                   QUALIFY bb_code IS NULL
                        OR row_number() OVER (PARTITION BY as_of, bb_code ORDER BY change_date, master_id) = 1)
    QUALIFY sedol IS NULL OR row_number() OVER (PARTITION BY as_of, sedol ORDER BY change_date, master_id) = 1),
listed AS (
    SELECT *, row_number() OVER (ORDER BY change_date NULLS LAST, master_id) AS place
    FROM (SELECT * FROM changed UNION ALL SELECT * FROM dates JOIN master_rows ON change_date IS NULL))
SELECT as_of, master_id, change_date, sedol, bb_code, isin, fs_id_r, sec_name, country_exchange, currency, sedol_hist_0
FROM (SELECT * FROM listed QUALIFY bb_code IS NULL OR place = min(place) OVER (PARTITION BY as_of, bb_code))
QUALIFY sedol IS NULL OR place = min(place) OVER (PARTITION BY as_of, sedol)

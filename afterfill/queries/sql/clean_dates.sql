WITH typed AS (
    SELECT ticket_id, settle_text, split_part(trim(settle_text), ' ', 1) AS word,
           string_split_regex(word, '[-/\\]') AS p,
           regexp_full_match(word, '\w+/\w+/\w+|\w+-\w+-\w+|\w+\\\w+\\\w+') AS has_three_pieces,
           CASE length(p[3]) WHEN 4 THEN p[3] WHEN 2 THEN if(p[3] >= '69', '19', '20') || p[3] END AS year
    FROM manual_tickets),
parsed AS (
    SELECT *, [CASE WHEN regexp_full_match(word, '[0-9]{8}') AND word BETWEEN '1976' AND '20999999'
                        THEN try_strptime(word, '%Y%m%d')
                    WHEN regexp_full_match(word, '[0-9]{1,5}') THEN DATE '1899-12-30' + try_cast(word AS int)
                    WHEN NOT has_three_pieces THEN NULL
                    WHEN length(p[2]) = 3 THEN try_strptime(p[1] || ' ' || p[2] || ' ' || year, '%d %b %Y')
                    WHEN length(p[1]) = 4 THEN try_strptime(array_to_string(p, ' '), '%Y %m %d')
                    ELSE try_strptime(p[day_at] || ' ' || p[3 - day_at] || ' ' || year, '%d %m %Y') END::date
               FOR day_at IN [1, 2]] AS readings
    FROM typed)
SELECT ticket_id, readings[1] AS settle_date, readings[2] AS settle_date_us,
       coalesce(word, '') <> '' AND readings[1] IS NULL AS rejected
FROM parsed

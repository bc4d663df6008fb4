-- Each day with the number of weekdays up to and including it, and up to but excluding it.
SELECT day, is_weekday, sum(is_weekday::int) OVER (ORDER BY day) AS through,
       sum(is_weekday::int) OVER (ORDER BY day) - is_weekday::int AS before
FROM (SELECT range::date AS day, isodow(range) <= 5 AS is_weekday
      FROM range(DATE '2000-01-01', DATE '2060-01-01', INTERVAL 1 DAY))

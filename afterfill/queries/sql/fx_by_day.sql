-- For each day, the fixing in force and its first rate per currency.
SELECT d.day, d.rate_date, r.currency, r.fx
FROM (SELECT day, (SELECT max(ref_date) FROM ref_data WHERE ref_kind = 'fx' AND ref_date <= day) AS rate_date
      FROM calendar_days) d
JOIN (SELECT DISTINCT ON (ref_date, currency) * FROM ref_data WHERE ref_kind = 'fx' ORDER BY ref_id) r
  ON r.ref_date = d.rate_date

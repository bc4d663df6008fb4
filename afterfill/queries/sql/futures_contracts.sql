SELECT bb_fut_prefix || '=' || suffix || ' IS' AS bb_code, size AS multiplier,
       regexp_replace(listed.ric, '\.NS$', '') || suffix || ':NS' AS ric, ticker || ' IN' AS z_bb_code,
       max(map_date) AS last_date
FROM (SELECT *, future_suffix AS suffix, multiplier AS size FROM futures_history
      UNION ALL SELECT *, future_suffix_next, multiplier_next FROM futures_history)
LEFT JOIN (SELECT DISTINCT ON (bb_code_traded) bb_code_traded, ric FROM traded_lines
           WHERE line_kind = 'listing' AND ric LIKE '%.NS' ORDER BY line_id) listed
  ON bb_code_traded = ticker || ' IS Equity'
WHERE bb_fut_prefix <> '' AND suffix IS NOT NULL
GROUP BY 1, 2, 3, 4

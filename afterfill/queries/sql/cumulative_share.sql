SELECT fund, holding_date, ticker, value_usd, rank_no,
       running / nullif(max(running) OVER (PARTITION BY fund, holding_date), 0) AS cumulative_share
FROM (SELECT *, (row_number() OVER largest_first)::int AS rank_no, sum(value_usd) OVER largest_first AS running
      FROM (SELECT fund, holding_date, ticker, sum(value_usd) AS value_usd
            FROM physical_market_value WHERE value_usd IS NOT NULL GROUP BY ALL)
      WINDOW largest_first AS (PARTITION BY fund, holding_date ORDER BY value_usd DESC, ticker))

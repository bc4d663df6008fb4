SELECT feed, trade_date, fund, count(*) AS record_count, coalesce(sum(quantity), 0)::decimal(20, 4) AS total_quantity
FROM (SELECT 'feed_fund_fills' AS feed, trade_date, fund, quantity FROM feed_fund_fills
      UNION ALL SELECT 'feed_order_import', trade_date, fund, quantity FROM feed_order_import
      UNION ALL SELECT 'feed_boaml', trade_date, fund, quantity FROM feed_boaml
      UNION ALL SELECT 'feed_gs', trade_date, fund, quantity FROM feed_gs
      UNION ALL SELECT 'feed_platform', trade_date, fund, quantity FROM feed_platform)
GROUP BY ALL

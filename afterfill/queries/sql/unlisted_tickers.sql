SELECT emsx_ticker AS ticker, count(*) AS order_count, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM live_orders ANTI JOIN traded_lines ON bb_code_traded = emsx_ticker
GROUP BY ALL

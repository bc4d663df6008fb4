SELECT trade_date, market, count(*) AS trade_count FROM settlement_dates WHERE counted_date IS NULL GROUP BY ALL

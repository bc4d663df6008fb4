SELECT fund, holding_date, ticker, sec_name, curr_underlying, price_local_now AS price, fx_rate_now AS fx_rate,
       sum(quantity_adj)::decimal(20, 4) AS quantity, sum(quantity_adj * (close_price - cost)) AS pnl_usd
FROM valued_lots WHERE on_swap = 'SWAP' GROUP BY ALL

SELECT fund, holding_date, ticker, price_local_now AS price, fx_rate_now AS fx_rate,
       sum(quantity_adj)::decimal(20, 4) AS quantity,
       sum(quantity_adj * price_local_now / nullif(fx_rate_now, 0)) AS value_usd
FROM valued_lots WHERE on_swap = 'PHYSICAL' AND ticker NOT LIKE '%CASH%' GROUP BY ALL

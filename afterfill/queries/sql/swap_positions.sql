SELECT fund, holding_date, prime, ticker, sec_name, close_price, sum(quantity_adj)::decimal(20, 4) AS quantity,
       sum(cost * quantity_adj) / nullif(sum(quantity_adj), 0) AS open_price,
       sum(quantity_adj * (close_price - cost)) AS mtm
FROM valued_lots WHERE on_swap = 'SWAP' GROUP BY ALL

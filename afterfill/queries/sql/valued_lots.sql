SELECT *, bb_code AS ticker, price_local_now / nullif(fx_rate_now, 0) AS close_price,
       price_local_adj / nullif(fx_rate_adj, 0) AS cost
FROM book_holdings

WITH cleared AS (
    SELECT t.*, account, emsx_sedol, settle_date, rate,
           coalesce(nullif(replace(split_part(notes, '|', 1), '#', ''), ''), emsx_sequence::varchar) AS stem,
           row_number() OVER (PARTITION BY t.trade_date, stem ORDER BY emsx_sequence, leg_no) AS use_no
    FROM allocated_trades t
    JOIN trade_charges USING (trade_date, emsx_sequence, leg_no)
    JOIN live_orders USING (trade_date, emsx_sequence)
    JOIN settlement_dates USING (trade_date, emsx_sequence)
    JOIN (SELECT fund, MAP {'swap': 'Y', 'physical': 'N'}[account_role] AS swap, min(account) AS account
          FROM fund_accounts WHERE broker = 'GS' GROUP BY ALL) USING (fund, swap)
    LEFT JOIN rates_by_day r ON r.trade_date = t.trade_date AND r.market = t.market AND r.broker = exec_broker
    WHERE card_broker = 'GS' AND t.market <> 'IN'),
stems AS (SELECT trade_date, stem, count(*) AS uses FROM cleared GROUP BY ALL),
lettered AS (
    SELECT trade_date, stem, n, stem || if(n = 1, '', array_to_string(
               [chr(97 + ((n - (26 * unit - 1) // 25) // unit % 26)::int)
                FOR unit IN [456976, 17576, 676, 26, 1] IF n >= (26 * unit - 1) // 25], '')) AS order_number
    FROM (SELECT *, unnest(range(1, uses + 100)) AS n FROM stems)),
-- Passes over other references; a clash between two references' lettered repeats is left to the tests.
free AS (
    SELECT l.*, row_number() OVER (PARTITION BY l.trade_date, l.stem ORDER BY n) AS use_no
    FROM lettered l ANTI JOIN stems s ON s.trade_date = l.trade_date AND s.stem = order_number AND s.stem <> l.stem)
SELECT trade_date, emsx_sequence, leg_no, fund, order_number,
       account,
       if(trim(emsx_sedol) NOT IN ('', 'nan', 'NULL', 'NO_ID', '@NA', '#N/A', 'Inf', '-Inf'), trim(emsx_sedol), ticker)
           AS security_id,
       exec_broker, prime, MAP {'B': 'B', 'S': 'S', 'H': 'SS', 'C': 'BC'}[side] AS transaction_type,
       if(swap = 'Y', 'USD', currency) AS settle_currency, settle_date, filled AS quantity, price,
       if(swap = 'Y', 0, filled * price * rate) AS commission,
       if(swap = 'Y', 0, filled * price * MAP {'HK': 0.001}[market]) AS trade_tax,
       if(swap = 'Y', 0, filled * price * MAP {'HK': 0.000077, 'SG': 0.0004}[market]) AS misc_money, swap
FROM cleared JOIN free USING (trade_date, stem, use_no)

WITH stated AS (
    SELECT o.*, if(emsx_custom_note1 LIKE '%MULTI%', alloc, emsx_custom_note1) AS allocation,
           coalesce(allocation LIKE '%;%' OR emsx_account = 'MULTI', false) AS is_split
    FROM live_orders o
    LEFT JOIN (SELECT DISTINCT ON (alloc_date, emsx_notes) * FROM blotter_allocs ORDER BY alloc_id) a
      ON a.alloc_date = o.trade_date AND a.emsx_notes = o.emsx_notes),
pieces AS (
    SELECT *, trim(unnest(string_split(allocation, ';'))) AS piece,
           generate_subscripts(string_split(allocation, ';'), 1)::int AS leg_no
    FROM stated WHERE is_split)
SELECT trade_date, emsx_sequence, leg_no, is_split, allocation,
       if(contains(piece, 'FND_'), '', 'FND_') || split_part(piece, ':', 1) AS fund,
       try_cast(split_part(piece, ':', 2) AS decimal(20, 4)) AS requested
FROM pieces
QUALIFY bool_and(regexp_full_match(piece, '[^:]+:[0-9]{1,15}')) OVER (PARTITION BY trade_date, emsx_sequence)
UNION ALL
SELECT trade_date, emsx_sequence, 1, is_split, allocation, coalesce(emsx_account, emsx_port_name), emsx_amount
FROM stated WHERE NOT is_split

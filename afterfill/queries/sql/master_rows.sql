SELECT master_id, change_date,
       if(COLUMNS(* EXCLUDE (master_id, change_date)) IN ('', 'nan', 'NULL', 'NO_ID', '@NA', '#N/A', 'Inf', '-Inf'),
          NULL, COLUMNS(* EXCLUDE (master_id, change_date)))
FROM security_master

SELECT trade_date, emsx_sequence, market, snapshot_at, emsx_ticker, emsx_status, emsx_amount, emsx_day_fill,
       emsx_day_avg_price
FROM closing_messages

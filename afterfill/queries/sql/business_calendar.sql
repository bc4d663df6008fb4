SELECT fund, t.day AS business_day, previous.day AS previous_day, next.day AS next_day, back.day AS lookback_start,
       t.day = last_day(t.day) AS is_month_end, strftime(t.day - INTERVAL 1 MONTH, '%b %y') AS month_label
FROM (SELECT fund, min(trade_date) AS first_day, max(date_settle) AS final_day FROM cash_tickets GROUP BY fund)
JOIN weekdays t ON t.day BETWEEN first_day AND final_day
JOIN weekdays previous ON previous.number = t.number - 1
JOIN weekdays next ON next.number = t.number + 1
JOIN weekdays back ON back.number = t.number - 5

SELECT day, through AS number FROM calendar_days WHERE is_weekday

SELECT * FROM closing_messages WHERE coalesce(emsx_status, '') <> 'CANCEL'

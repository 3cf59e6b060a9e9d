SELECT track_id, track_name, plays, distinct_users, countries FROM main_chart

SELECT * FROM {{movers_reports}} WHERE period_hours = 168

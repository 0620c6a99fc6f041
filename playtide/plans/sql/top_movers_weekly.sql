SELECT * EXCLUDE (period_hours, band) FROM {{period_movers}} WHERE period_hours = 168 AND rank <= 10

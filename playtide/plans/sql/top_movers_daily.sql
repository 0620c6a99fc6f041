SELECT * EXCLUDE (period_hours, band) FROM {{period_movers}} WHERE period_hours = 24 AND rank <= 10

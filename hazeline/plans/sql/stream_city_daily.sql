{{city_daily_live}}

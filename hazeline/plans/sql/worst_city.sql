SELECT city, mean_aqi FROM ({{city_aqi_ranking}}) WHERE aqi_rank = 1

SELECT row_number() OVER (ORDER BY count(*) DESC, city_path)::INTEGER AS position, city_path,
       count(*) AS restaurant_count
FROM restaurants
GROUP BY city_path
QUALIFY position <= 20

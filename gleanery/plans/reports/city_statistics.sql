WITH favourites AS (
    SELECT state_name, city_name, tag
    FROM (SELECT DISTINCT id, state_name, city_name, unnest(cuisine_tags) AS tag FROM restaurants)
    WHERE tag <> ''
    GROUP BY state_name, city_name, tag
    QUALIFY row_number() OVER (PARTITION BY state_name, city_name ORDER BY count(*) DESC, tag) = 1
)
SELECT state_name, city_name, count(*) AS venues, avg(if(type = 'vegan', 1, 0)) AS vegan_share,
       avg(rating) AS avg_rating_all, avg(nullif(rating, 0)) AS avg_rating_rated,
       sum(coalesce(review_count, 0))::BIGINT AS reviews, count(latitude + longitude) AS with_coordinates,
       count(nullif(phone, '')) AS with_phone, any_value(tag) AS top_cuisine
FROM restaurants
LEFT JOIN favourites USING (state_name, city_name)
GROUP BY state_name, city_name
HAVING count(*) >= 10

WITH located AS (
    SELECT venue_id, name, type, radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lng
    FROM (FROM restaurants QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY id DESC) = 1)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude != 0 OR longitude != 0)
), pairs AS (
    SELECT a.venue_id, b.venue_id AS near_venue_id, b.name AS near_name,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2
           ))))::INT AS distance_m
    FROM located a JOIN located b ON b.type = 'vegan' AND b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002
    WHERE a.venue_id != b.venue_id
)
SELECT venue_id, row_number() OVER (PARTITION BY venue_id ORDER BY distance_m, near_venue_id)::INT AS position,
       near_venue_id, near_name, distance_m
FROM pairs
WHERE distance_m <= 10000
QUALIFY position <= 5

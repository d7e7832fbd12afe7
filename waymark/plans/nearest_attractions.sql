-- The five nearest of all other attractions, by comparing every pair.
WITH catalogue AS (
{attraction_catalogue}
),
points AS (
    SELECT url, lat, lng FROM catalogue WHERE status = 'ok' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.url, b.url AS neighbour_url,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))) AS distance_km
    FROM points a JOIN points b ON a.url <> b.url
)
SELECT url, CAST(row_number() OVER (PARTITION BY url ORDER BY distance_km, neighbour_url) AS INTEGER) AS rank, neighbour_url, distance_km
FROM pairs QUALIFY rank <= 5

-- Attractions per zoom level and tile of a web map.
WITH catalogue AS (
{attraction_catalogue}
),
placed AS (
    SELECT url, lat, lng, CAST(zoom AS INTEGER) AS zoom,
           floor(pow(2, zoom) * (lng + 180) / 360) AS x,
           floor(pow(2, zoom) * (1 - asinh(tan(radians(lat))) / pi()) / 2) AS y
    FROM catalogue, range(0, 15) z(zoom)
    WHERE status = 'ok' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)
SELECT zoom,
       CAST(greatest(0, least(pow(2, zoom) - 1, x)) AS INTEGER) AS x,
       CAST(greatest(0, least(pow(2, zoom) - 1, y)) AS INTEGER) AS y,
       count(*) AS attractions, avg(lat) AS lat, avg(lng) AS lng,
       CASE WHEN count(*) = 1 THEN min(url) END AS url
FROM placed GROUP BY 1, 2, 3

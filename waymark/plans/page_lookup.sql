-- One usable body per crawl and URL, with the number of captures of any status.
WITH ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY crawl_id, url) AS n_captures,
           row_number() OVER (PARTITION BY crawl_id, url
                              ORDER BY (http_status = 200) DESC NULLS LAST, fetched_at DESC, capture_id DESC) AS rk
    FROM crawl_pages
)
SELECT crawl_id, url, capture_id, fetched_at, n_captures, html
FROM ranked WHERE rk = 1 AND http_status = 200

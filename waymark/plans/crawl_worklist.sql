-- Requested listing and detail URLs with no usable capture in their crawl.
WITH requests AS (
    SELECT region, 'https://www.oddstops.example/' || '/location/' || lower(region) || '/all' AS url FROM region_codes
),
listing_pick AS (
    SELECT p.crawl_id, r.region, coalesce(p.html, '') AS html,
           row_number() OVER (PARTITION BY p.crawl_id, p.url ORDER BY p.fetched_at DESC, p.capture_id DESC) AS rk
    FROM crawl_pages p JOIN requests r ON p.url = r.url
    WHERE p.http_status = 200
),
marker_lines AS (
    SELECT crawl_id, region,
           list_filter(string_split(html, chr(10)), lambda l: contains(l, '<li><span> <a href=')) AS ls
    FROM listing_pick WHERE rk = 1
),
numbered AS (
    SELECT crawl_id, region, unnest(ls) AS line, unnest(generate_series(1, len(ls))) AS line_no
    FROM marker_lines
),
entries AS (
    SELECT crawl_id, region, CAST(line_no AS INTEGER) AS line_no,
           string_split(replace(string_split(line, '<strong>')[-1], ':</strong>', ''), '</a>')[1] AS entry
    FROM numbered
),
listing AS (
    SELECT crawl_id, region, line_no, entry,
           'https://www.oddstops.example/' || string_split(string_split(entry, '<a href="')[-1], '">')[1] AS url
    FROM entries
)
SELECT q.crawl_id, q.url, q.kind, coalesce(s.n, 0) AS attempts
FROM (
    SELECT crawl_id, url, max(kind) AS kind FROM (
        SELECT c.crawl_id, r.url, 'listing' AS kind
        FROM (SELECT DISTINCT crawl_id FROM crawl_pages) c, requests r
        UNION ALL
        SELECT crawl_id, url, 'detail' AS kind FROM listing
    ) GROUP BY crawl_id, url
) q
LEFT JOIN (
    SELECT crawl_id, url, count(*) AS n, bool_or(coalesce(http_status = 200, false)) AS usable
    FROM crawl_pages GROUP BY crawl_id, url
) s ON q.crawl_id = s.crawl_id AND q.url = s.url
WHERE NOT coalesce(s.usable, false)

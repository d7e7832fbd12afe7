-- Entries added, removed or changed since each region's previous harvest.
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
),
detail_pick AS (
    SELECT crawl_id, url, html,
           row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at DESC, capture_id DESC) AS rk
    FROM crawl_pages WHERE http_status = 200
),
detail AS (
    SELECT crawl_id, url, string_split(trim(regexp_replace(array_to_string(regexp_extract_all(coalesce(html, ''), '<h1>(.*)</h1', 1), ' '), '[ \t\n]+', ' ', 'g'), ' '), '</a>')[-1] AS name, regexp_replace(rtrim(array_to_string(list_transform(regexp_extract_all(coalesce(html, ''), 'Address:(.+)</a></dd><dt>', 1), lambda m: string_split(m, '>')[-1]), chr(10)), chr(10)), '[ \t\n]+', ' ', 'g') AS address
    FROM detail_pick WHERE rk = 1
),
harvest AS (
    SELECT l.crawl_id, l.region, l.line_no, l.url, coalesce(d.name, '') AS name, coalesce(d.address, '') AS address
    FROM listing l LEFT JOIN detail d ON l.crawl_id = d.crawl_id AND l.url = d.url
),
per_url AS (
    SELECT crawl_id, region, url, min({'name': name, 'address': address}) AS v
    FROM harvest GROUP BY crawl_id, region, url
),
runs AS (
    SELECT region, crawl_id, lag(crawl_id) OVER (PARTITION BY region ORDER BY crawl_id) AS previous_crawl_id
    FROM listing_pick WHERE rk = 1
),
pairs AS (
    SELECT * FROM runs WHERE previous_crawl_id IS NOT NULL
),
cur AS (
    SELECT e.crawl_id, p.previous_crawl_id, e.region, e.url, e.v
    FROM per_url e JOIN pairs p ON e.region = p.region AND e.crawl_id = p.crawl_id
),
prev AS (
    SELECT p.crawl_id, p.previous_crawl_id, e.region, e.url, e.v AS pv
    FROM per_url e JOIN pairs p ON e.region = p.region AND e.crawl_id = p.previous_crawl_id
),
both_sides AS (
    SELECT coalesce(c.crawl_id, q.crawl_id) AS crawl_id,
           coalesce(c.previous_crawl_id, q.previous_crawl_id) AS previous_crawl_id,
           coalesce(c.region, q.region) AS region,
           coalesce(c.url, q.url) AS url,
           c.v, q.pv
    FROM cur c FULL OUTER JOIN prev q
      ON c.crawl_id = q.crawl_id AND c.region = q.region AND c.url = q.url
)
SELECT crawl_id, previous_crawl_id, region, url,
       CASE WHEN pv IS NULL THEN 'added' WHEN v IS NULL THEN 'removed' ELSE 'changed' END AS change,
       v.name AS name, v.address AS address, pv.name AS previous_name, pv.address AS previous_address
FROM both_sides
WHERE pv IS NULL OR v IS NULL OR v.name <> pv.name OR v.address <> pv.address

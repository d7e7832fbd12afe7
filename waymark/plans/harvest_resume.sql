-- Harvest that reuses the entries a stopped run saved.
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
)
SELECT e.crawl_id, e.region, e.line_no, e.url, coalesce(d.name, '') AS name, coalesce(d.address, '') AS address, e.from_saved
FROM (
    SELECT crawl_id, region, line_no, url, false AS from_saved FROM listing l
    WHERE NOT EXISTS (SELECT 1 FROM saved_entries s WHERE s.crawl_id = l.crawl_id AND s.region = l.region)
    UNION ALL
    SELECT crawl_id, region, line_no,
           'https://www.oddstops.example/' || string_split(string_split(entry, '<a href="')[-1], '">')[1] AS url, true AS from_saved
    FROM (SELECT DISTINCT crawl_id, region, line_no, entry FROM saved_entries)
) e LEFT JOIN detail d ON e.crawl_id = d.crawl_id AND e.url = d.url

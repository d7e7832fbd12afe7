-- Each listed attraction once, as the newest of its usable captures shows it.
WITH harvested AS (
{harvest_resume}
),
resolved AS (
{resolved_addresses}
),
listed AS (
    SELECT url, list(DISTINCT region ORDER BY region) AS regions FROM harvested GROUP BY url
),
captured AS (
    SELECT url, fetched_at, coalesce(html, '') AS html,
           row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS rk
    FROM crawl_pages WHERE http_status = 200
),
shown AS (
    SELECT url, fetched_at,
           string_split(string_split(trim(regexp_replace(array_to_string(regexp_extract_all(html, '<h1>(.*)</h1', 1), ' '), '[ \t\n]+', ' ', 'g'), ' '), '</a>')[-1], 'a>:')[-1] AS name,
           array_to_string(list_transform(regexp_extract_all(html, 'Address:(.+)</a></dd><dt>', 1), lambda m: string_split(m, '>')[-1]), chr(10)) AS address
    FROM captured WHERE rk = 1
),
cleaned AS (
    SELECT url, fetched_at,
           trim(regexp_replace(replace(name, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(replace(address, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS address
    FROM shown
)
SELECT l.url, l.regions, c.name, c.address, c.fetched_at,
       CASE WHEN c.address = '' THEN 'invalid_address' ELSE coalesce(r.status, 'no_response') END AS status,
       r.formatted_address, r.lat, r.lng, r.types, r.county, r.state
FROM listed l JOIN cleaned c ON l.url = c.url LEFT JOIN resolved r ON c.address <> '' AND r.address = c.address

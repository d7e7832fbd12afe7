-- Every version of each attraction's name and address, with the time it was shown.
WITH fields AS (
    SELECT * FROM (
{detail_page_fields}
    )
),
captured AS (
    SELECT f.url, p.fetched_at, p.capture_id,
           trim(regexp_replace(replace(string_split(f.name, 'a>:')[-1], '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(replace(f.address, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS address
    FROM fields f JOIN crawl_pages p USING (capture_id)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, capture_id)
            - row_number() OVER (PARTITION BY url, name, address ORDER BY fetched_at, capture_id) AS island
    FROM captured
),
versions AS (
    SELECT url, name, address, min(fetched_at) AS valid_from, min((fetched_at, capture_id)) AS first, count(*) AS captures
    FROM numbered GROUP BY url, name, address, island
)
SELECT url, CAST(row_number() OVER w AS INTEGER) AS version, name, address, valid_from, lead(valid_from) OVER w AS valid_to, captures
FROM versions WINDOW w AS (PARTITION BY url ORDER BY first)

-- Each attraction of a region once, with its newest known name and address.
WITH piped AS (
    SELECT *, regexp_replace(line, '\r$', '') AS body, replace(regexp_replace(line, '\r$', ''), '::', '|') AS l FROM detail_lines
),
fields AS (
    SELECT region, source, line_no, ingested_at,
           CASE WHEN contains(l, '|') THEN coalesce(string_split(l, '|')[1], '') ELSE body END AS f1,
           CASE WHEN contains(l, '|') THEN coalesce(string_split(l, '|')[2], '') ELSE body END AS f2,
           CASE WHEN contains(l, '|') THEN coalesce(string_split(l, '|')[3], '') ELSE body END AS f3
    FROM piped
),
cleaned AS (
    SELECT region, source, line_no, ingested_at,
           trim(regexp_replace(replace(f1, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS url,
           trim(regexp_replace(replace(string_split(f2, 'a>:')[-1], '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(replace(f3, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS address
    FROM fields
)
SELECT region, url,
       coalesce(arg_max(name, (ingested_at, source, line_no)) FILTER (name <> ''), '') AS name,
       coalesce(arg_max(address, (ingested_at, source, line_no)) FILTER (address <> ''), '') AS address,
       count(DISTINCT source) AS sources
FROM cleaned WHERE url <> '' GROUP BY region, url

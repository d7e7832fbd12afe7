-- Harvested, cleaned records of every crawl that geocode to a place.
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
cleaned_harvest AS (
    SELECT crawl_id, region, line_no,
           trim(regexp_replace(replace(url, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS url,
           trim(regexp_replace(replace(string_split(name, 'a>:')[-1], '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(replace(address, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS address
    FROM harvest
),
resolved AS (
    WITH ranked AS (
        SELECT *,
               row_number() OVER (PARTITION BY address
                                  ORDER BY (response IS NOT NULL) DESC, fetched_at DESC, response_id DESC) AS rk
        FROM geo_responses
    ),
    chosen AS (
        SELECT address,
               CASE WHEN response IS NOT NULL THEN response_id END AS response_id,
               response,
               CASE WHEN response IS NOT NULL AND json_valid(response) AND json_type(response) = 'ARRAY'
                    THEN json_array_length(response) END AS n
        FROM ranked WHERE rk = 1
    ),
    first_candidate AS (
        SELECT *,
               CASE WHEN n > 0 THEN json_extract(response, '$[0]') END AS c
        FROM chosen
    ),
    checked AS (
        SELECT *,
               c IS NOT NULL AND json_type(c) = 'OBJECT'
                 AND json_type(c, '$.formatted_address') = 'VARCHAR'
                 AND json_type(c, '$.geometry.location.lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                 AND json_type(c, '$.geometry.location.lng') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'INTEGER')
                 AND json_type(c, '$.types') = 'ARRAY'
                 AND json_type(c, '$.address_components') = 'ARRAY' AS complete
        FROM first_candidate
    ),
    status AS (
        SELECT *,
               CASE WHEN response IS NULL THEN 'no_response'
                    WHEN n IS NULL THEN 'incomplete_result'
                    WHEN n = 0 THEN 'no_result'
                    WHEN complete THEN 'ok'
                    ELSE 'incomplete_result' END AS status,
               CAST(json_extract(c, '$.address_components') AS JSON[]) AS comps
        FROM checked
    )
    SELECT address,
           response_id,
           status,
           CASE WHEN status = 'ok' THEN json_extract_string(c, '$.formatted_address') END AS formatted_address,
           CASE WHEN status = 'ok' THEN CAST(json_extract(c, '$.geometry.location.lat') AS DOUBLE) END AS lat,
           CASE WHEN status = 'ok' THEN CAST(json_extract(c, '$.geometry.location.lng') AS DOUBLE) END AS lng,
           CASE WHEN status = 'ok' THEN CAST(json_extract(c, '$.types') AS VARCHAR[]) END AS types,
           CASE WHEN status = 'ok' THEN json_extract_string(
               list_filter(comps, lambda x: len(list_filter(CAST(json_extract(x, '$.types') AS VARCHAR[]),
                                                            lambda t: contains(t, 'administrative_area_level_2'))) > 0)[-1],
               '$.long_name') END AS county,
           CASE WHEN status = 'ok' THEN json_extract_string(
               list_filter(comps, lambda x: len(list_filter(CAST(json_extract(x, '$.types') AS VARCHAR[]),
                                                            lambda t: contains(t, 'administrative_area_level_1'))) > 0)[-1],
               '$.long_name') END AS state,
           CAST(n AS INTEGER) AS n_candidates
    FROM status
)
SELECT h.crawl_id, h.region, h.line_no, h.name, r.formatted_address, r.lat, r.lng, r.types, r.county, r.state, h.url
FROM cleaned_harvest h JOIN resolved r ON h.address = r.address
WHERE h.address <> '' AND r.status = 'ok'

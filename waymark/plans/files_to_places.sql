-- Cleaned details records that geocode to a place.
WITH lines AS (
    SELECT DISTINCT source, region, line_no, line FROM detail_lines
),
piped AS (
    SELECT *, replace(line, '::', '|') AS l FROM lines
),
fields AS (
    SELECT source, region, line_no,
           CASE WHEN contains(l, '|') THEN coalesce(string_split(l, '|')[1], '') ELSE line END AS f1,
           CASE WHEN contains(l, '|') THEN coalesce(string_split(l, '|')[2], '') ELSE line END AS f2,
           CASE WHEN contains(l, '|') THEN coalesce(string_split(l, '|')[3], '') ELSE line END AS f3
    FROM piped
),
cleaned AS (
    SELECT source, region, line_no,
           trim(regexp_replace(replace(f1, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS url,
           trim(regexp_replace(replace(string_split(f2, 'a>:')[-1], '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS name,
           trim(regexp_replace(replace(f3, '"', ''), '[ \t\n]+', ' ', 'g'), ' ') AS address
    FROM fields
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
SELECT c.source, c.region, c.line_no, c.name, r.formatted_address, r.lat, r.lng, r.types, r.county, r.state, c.url
FROM cleaned c JOIN resolved r ON c.address = r.address
WHERE c.address <> '' AND r.status = 'ok'

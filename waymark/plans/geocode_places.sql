-- Details records with a usable stored reply, as places.
WITH lines AS (
    SELECT DISTINCT source, region, line_no, line FROM detail_lines
),
bodies AS (
    SELECT source, region, line_no, regexp_replace(line, '\r$', '') AS body FROM lines
),
split AS (
    SELECT *, regexp_extract_all('|' || body, '\|("(?:[^"]|"")*(?:"[^|]*)?|[^|]*)', 1) AS fields FROM bodies
),
unquoted AS (
    SELECT source, region, line_no, body = '' OR len(fields) < 3 AS malformed,
           list_transform(fields, lambda f: CASE WHEN starts_with(f, '"')
               THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                    || regexp_replace(f, '^"(?:[^"]|"")*"?', '')
               ELSE f END) AS vals
    FROM split
),
parsed AS (
    SELECT source, region, line_no,
           CASE WHEN NOT malformed THEN vals[1] END AS url,
           CASE WHEN NOT malformed THEN vals[2] END AS name,
           CASE WHEN NOT malformed THEN vals[3] END AS address,
           malformed
    FROM unquoted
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
),
rows AS (
    SELECT p.*, r.status AS r_status, r.formatted_address, r.lat, r.lng, r.types, r.county, r.state,
           CASE WHEN p.malformed THEN 'malformed_row'
                WHEN p.address = '' THEN 'invalid_address'
                WHEN r.status IS NULL OR r.status = 'no_response' THEN 'no_response'
                WHEN r.status <> 'ok' THEN r.status END AS reason
    FROM parsed p LEFT JOIN resolved r ON NOT p.malformed AND p.address <> '' AND p.address = r.address
)
SELECT source, region, line_no, name, formatted_address, lat, lng, types, county, state, url FROM rows WHERE reason IS NULL

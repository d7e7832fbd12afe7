-- Details lines read as quoted pipe-delimited records; malformed lines flagged.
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
)
SELECT source, region, line_no, url, name, address, malformed FROM parsed

-- Every details line normalised into url, name and address.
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
)
SELECT source, region, line_no, url, name, address FROM cleaned

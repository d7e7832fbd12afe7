-- Name and address of every usable detail-page capture.
SELECT capture_id, crawl_id, url, string_split(trim(regexp_replace(array_to_string(regexp_extract_all(coalesce(html, ''), '<h1>(.*)</h1', 1), ' '), '[ \t\n]+', ' ', 'g'), ' '), '</a>')[-1] AS name, regexp_replace(rtrim(array_to_string(list_transform(regexp_extract_all(coalesce(html, ''), 'Address:(.+)</a></dd><dt>', 1), lambda m: string_split(m, '>')[-1]), chr(10)), chr(10)), '[ \t\n]+', ' ', 'g') AS address
FROM crawl_pages
WHERE http_status = 200 AND contains(url, '/story/')

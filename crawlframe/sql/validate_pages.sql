-- Per fetch, the first failed check: status, body, closing tag, host.
WITH f AS (
    SELECT DISTINCT page_id, url, http_status, html FROM crawled_pages
), r AS (
    SELECT page_id, url,
        CASE
            WHEN http_status IS NULL OR http_status <> 200 THEN 'bad_status'
            WHEN html IS NULL OR html = '' THEN 'no_body'
            WHEN position('</html>' IN lower(html)) = 0 THEN 'truncated'
            WHEN NOT starts_with(url, 'https://media.example.com/') THEN 'bad_url'
        END AS reason
    FROM f
)
SELECT page_id, url, reason IS NULL AS valid, reason FROM r

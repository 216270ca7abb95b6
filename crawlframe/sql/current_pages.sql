-- Per exact URL: the latest successful fetch and the number of distinct fetches.
WITH f AS (
    SELECT DISTINCT page_id, url, fetched_at, http_status, html IS NOT NULL AS has_html FROM crawled_pages
), ok AS (
    SELECT url, page_id, fetched_at,
        row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM f WHERE http_status = 200 AND has_html
), cnt AS (
    SELECT url, count(DISTINCT page_id) AS fetches FROM f GROUP BY url
)
SELECT ok.url, ok.page_id, timezone('UTC', ok.fetched_at) AS fetched_at, cnt.fetches
FROM ok JOIN cnt USING (url)
WHERE rn = 1

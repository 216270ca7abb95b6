-- Hourly fetch, failure and distinct-URL counts per page kind.
WITH f AS (
    SELECT DISTINCT page_id, url, fetched_at, http_status, html IS NULL AS no_html FROM crawled_pages
), k AS (
    SELECT *, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1) AS path FROM f
), c AS (
    SELECT *,
        date_trunc('hour', timezone('UTC', fetched_at)) AS hour,
        CASE
            WHEN path = '/people' THEN 'profiles'
            WHEN path IN ('/video', '/video/search') THEN 'videos'
            WHEN starts_with(path, '/albums/') THEN 'albums'
            WHEN regexp_matches(path, '^/(performer|creator)/[^/]+/videos$') THEN 'profile_videos'
            WHEN path = '/watch.php' AND regexp_matches(url, '\?([^#]*&)?key(=|&|#|$)') THEN 'video_detail'
            WHEN regexp_matches(path, '^/album/[^/]+$') THEN 'album'
            WHEN regexp_matches(path, '^/photo/[^/]+$') THEN 'preview'
            ELSE 'other'
        END AS page_kind
    FROM k
)
SELECT hour, page_kind,
    count(*) AS fetches,
    count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200 OR no_html) AS failures,
    count(DISTINCT url) AS urls
FROM c
GROUP BY hour, page_kind

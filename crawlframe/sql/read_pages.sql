-- Every stored fetch once, with page kind, listing id and page number from its URL.
WITH f AS (
    SELECT DISTINCT page_id, url, fetched_at, http_status FROM crawled_pages
), k AS (
    SELECT *, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)', 1) AS path FROM f
), c AS (
    SELECT *,
        CASE
            WHEN path = '/people' THEN 'profiles'
            WHEN path IN ('/video', '/video/search') THEN 'videos'
            WHEN starts_with(path, '/albums/') THEN 'albums'
            WHEN regexp_matches(path, '^/(performer|creator)/[^/]+/videos$') THEN 'profile_videos'
            WHEN path = '/watch.php' AND regexp_matches(url, '\?([^#]*&)?key(=|&|#|$)') THEN 'video_detail'
            WHEN regexp_matches(path, '^/album/[^/]+$') THEN 'album'
            WHEN regexp_matches(path, '^/photo/[^/]+$') THEN 'preview'
            ELSE 'other'
        END AS page_kind,
        regexp_extract(url, '[?&]page=([^&#]*)', 1) AS raw_page,
        regexp_matches(url, '[?&]page=') AS has_page
    FROM k
)
SELECT
    page_id,
    url,
    timezone('UTC', fetched_at) AS fetched_at,
    http_status,
    page_kind,
    CASE WHEN page_kind IN ('profiles', 'videos', 'albums', 'profile_videos')
        THEN regexp_replace(regexp_replace(url, '([?&])page=[^&#]*&?', '\1', 'g'), '[?&]$', '')
    END AS listing_id,
    CASE WHEN has_page AND regexp_matches(raw_page, '^[+-]?[0-9]+$') THEN TRY_CAST(raw_page AS INTEGER) END AS page_num
FROM c

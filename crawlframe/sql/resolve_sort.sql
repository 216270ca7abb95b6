-- Sort code: the first vocabulary key contained in the lower-cased wish.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id,
        lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind,
        coalesce(len(keywords), 0) > 0 AS has_kw,
        lower(sort_by) AS s
    FROM search_requests
)
SELECT request_id, kind,
    CASE
        WHEN s IS NULL OR s = '' THEN NULL
        WHEN kind = 'profiles' THEN CASE
            WHEN contains(s, 'view') THEN 'mv' WHEN contains(s, 'trend') THEN 't'
            WHEN contains(s, 'subs') THEN 'ms' WHEN contains(s, 'alpha') THEN 'a'
            WHEN contains(s, 'videos') THEN 'nv' WHEN contains(s, 'random') THEN 'r' END
        WHEN kind = 'videos' AND has_kw THEN CASE
            WHEN contains(s, 'recent') THEN 'mr' WHEN contains(s, 'view') THEN 'mv'
            WHEN contains(s, 'rate') THEN 'tr' WHEN contains(s, 'long') THEN 'lg' END
        WHEN kind = 'videos' THEN CASE
            WHEN contains(s, 'view') THEN 'mv' WHEN contains(s, 'rate') THEN 'tr'
            WHEN contains(s, 'hot') THEN 'ht' WHEN contains(s, 'long') THEN 'lg'
            WHEN contains(s, 'new') THEN 'cm' END
    END AS sort_code
FROM r

-- Album search URL of every album request from category and free words.
WITH r AS (
    SELECT DISTINCT ON (request_id) request_id,
        lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind,
        coalesce(len(keywords), 0) > 0 AS has_kw,
        list_filter(coalesce(keywords, []::VARCHAR[]), lambda x: x IS NOT NULL) AS words,
        lower(sort_by) AS s,
        greatest(coalesce(page, 1), 1) AS p
    FROM search_requests
), c AS (
    SELECT *,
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
        END AS code,
        list_filter(list_transform(words, lambda x: CASE WHEN x IN ('pro', 'professional') THEN 'professional'
            WHEN x IN ('home', 'homemade') THEN 'homemade' END), lambda x: x IS NOT NULL) AS facets,
        regexp_replace(array_to_string(list_filter(words, lambda x: x NOT IN ('pro', 'professional', 'home', 'homemade')), ' '),
            '^\s+|\s+$', '', 'g') AS vsearch,
        array_to_string(list_filter(words, lambda x: x IN ('nature', 'city', 'misc', 'food', 'sport')), '-') AS cats,
        array_to_string(list_transform(list_filter(words, lambda x: x NOT IN ('nature', 'city', 'misc', 'food', 'sport')),
            lambda x: x || ' '), '') AS asearch
    FROM r
), planned AS (
    SELECT request_id, kind, p, code,
        CASE WHEN kind = 'videos' AND has_kw THEN vsearch WHEN kind = 'albums' THEN asearch END AS search,
        CASE WHEN kind = 'videos' AND has_kw THEN facets[-1] END AS facet,
        CASE WHEN kind = 'albums' THEN cats END AS categories,
        CASE
            WHEN kind = 'profiles' THEN 'https://media.example.com/people?'
                || CASE WHEN code IS NULL THEN '' ELSE 'o=' || code || '&' END || 'page='
            WHEN kind = 'videos' AND NOT has_kw THEN 'https://media.example.com/video?'
                || CASE WHEN code IS NULL THEN '' ELSE 'o=' || code || '&' END || 'page='
            WHEN kind = 'videos' THEN 'https://media.example.com/video/search?search='
                || replace(url_encode(vsearch), '%20', '+')
                || CASE WHEN len(facets) > 0 THEN '&p=' || facets[-1] ELSE '' END
                || CASE WHEN code IS NULL THEN '' ELSE '&o=' || code END || '&page='
            WHEN kind = 'albums' THEN 'https://media.example.com/albums/' || cats || '?search='
                || replace(url_encode(asearch), '%20', '+') || '&page='
        END AS prefix
    FROM c
    WHERE kind IN ('profiles', 'videos', 'albums')
)
SELECT request_id, prefix || p AS url, categories, search FROM planned WHERE kind = 'albums'

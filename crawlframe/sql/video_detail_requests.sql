-- Detail-page URL of each video look-up: the given watch URL, else one built from the key.
SELECT ref_id,
    CASE WHEN contains(url, '/watch.php?key=') THEN url
         WHEN key IS NOT NULL THEN 'https://media.example.com/watch.php?key=' || key END AS url,
    CASE WHEN NOT coalesce(contains(url, '/watch.php?key='), false) AND key IS NULL THEN 'no video' END AS error
FROM video_refs

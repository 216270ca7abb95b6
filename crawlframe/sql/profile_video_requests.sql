-- Profile look-ups validated, with the URL of the profile's video pages.
WITH r AS (
    SELECT DISTINCT ON (ref_id) ref_id, name, coalesce(lower(type), 'performer') AS t FROM profile_refs
)
SELECT ref_id,
    CASE WHEN name IS NULL OR name = '' OR t NOT IN ('performer', 'creator') THEN NULL
         ELSE 'https://media.example.com/' || t || '/' || name || '/videos' END AS url,
    CASE WHEN name IS NULL OR name = '' THEN 'bad name'
         WHEN t NOT IN ('performer', 'creator') THEN 'bad type' END AS error
FROM r

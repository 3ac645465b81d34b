-- Listings (first place of each slug) joined to each slug's latest good detail;
-- one row per name: most stars (nulls lowest), then the smallest slug.
WITH entries AS (
    SELECT page, fetched_at, unnest(j.results) AS r, generate_subscripts(j.results, 1) AS pos
    FROM (SELECT page, fetched_at, from_json(body, '{"results":[{"name":"VARCHAR","slug":"VARCHAR"}]}') AS j
          FROM marketplace_pages)
), listings AS (
    SELECT r.slug AS slug, arg_min(r.name, (page, pos, fetched_at)) AS name
    FROM entries WHERE r.slug IS NOT NULL GROUP BY r.slug
), latest AS (
    SELECT slug, arg_max(fetched_at, (fetched_at, body)) AS fetched_at, arg_max(body, (fetched_at, body)) AS body
    FROM marketplace_details GROUP BY slug
), good AS (
    SELECT slug, fetched_at,
           from_json(body, '{"payload":{"repository":{"owner":"VARCHAR","name":"VARCHAR"},"action":{"stars":"INTEGER"},"releaseData":{"latestRelease":{"tagName":"VARCHAR"}}}}') AS d
    FROM latest
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND NOT list_contains(json_keys(body), 'error')
), rows AS (
    SELECT l.name, l.slug,
           g.d.payload.repository.owner AS owner,
           g.d.payload.repository.name AS repo,
           g.d.payload.action.stars AS stars,
           g.d.payload.releaseData.latestRelease.tagName AS latest_version,
           g.fetched_at AS checked_at
    FROM listings l JOIN good g USING (slug)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY stars DESC NULLS LAST, slug) AS rn FROM rows
)
SELECT name, slug, owner, repo, stars, latest_version,
       CASE WHEN regexp_full_match(latest_version, 'v?[0-9]+(\.[0-9]+)*')
            THEN 'v' || regexp_extract(latest_version, '^v?([0-9]+)', 1) END AS latest_major_version,
       checked_at
FROM ranked WHERE rn = 1

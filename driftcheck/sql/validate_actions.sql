-- Per listed slug: missing required fields and shared names among slugs with a good latest
-- detail, plus slugs without any detail or whose latest detail is an error.
WITH entries AS (
    SELECT page, fetched_at, unnest(j.results) AS r, generate_subscripts(j.results, 1) AS pos
    FROM (SELECT page, fetched_at, from_json(body, '{"results":[{"name":"VARCHAR","slug":"VARCHAR"}]}') AS j
          FROM marketplace_pages)
), listings AS (
    SELECT r.slug AS slug, arg_min(r.name, (page, pos, fetched_at)) AS name
    FROM entries WHERE r.slug IS NOT NULL GROUP BY r.slug
), latest AS (
    SELECT slug, arg_max(body, (fetched_at, body)) AS body FROM marketplace_details GROUP BY slug
), status AS (
    SELECT slug, body,
           CASE WHEN NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) THEN 'not_object'
                WHEN list_contains(json_keys(body), 'error') THEN 'error' ELSE 'ok' END AS status
    FROM latest
), good AS (
    SELECT l.slug, l.name,
           json_extract_string(s.body, '$.payload.repository.owner') AS owner,
           json_extract_string(s.body, '$.payload.repository.name') AS repo,
           json_extract(s.body, '$.payload.action.stars') AS stars
    FROM listings l JOIN status s USING (slug)
    WHERE s.status = 'ok'
), counted AS (
    SELECT *, CASE WHEN name IS NOT NULL THEN count(*) OVER (PARTITION BY name) END AS name_rows FROM good
), field_rules AS (
    SELECT slug, name,
           unnest([
               CASE WHEN name IS NULL THEN 'missing:name' END,
               CASE WHEN owner IS NULL THEN 'missing:owner' END,
               CASE WHEN repo IS NULL THEN 'missing:repo' END,
               CASE WHEN stars IS NULL OR json_type(stars) = 'NULL' THEN 'missing:stars' END,
               CASE WHEN name_rows > 1 THEN 'duplicate_name' END
           ]) AS rule
    FROM counted
), detail_rules AS (
    SELECT l.slug, l.name,
           CASE WHEN s.slug IS NULL THEN 'no_detail' WHEN s.status = 'error' THEN 'error_detail' END AS rule
    FROM listings l LEFT JOIN status s USING (slug)
)
SELECT slug, name, rule FROM field_rules WHERE rule IS NOT NULL
UNION ALL
SELECT slug, name, rule FROM detail_rules WHERE rule IS NOT NULL

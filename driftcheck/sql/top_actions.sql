-- First 9900 surviving listings in (page, position) order of each page's latest fetch, ranked by stars.
WITH entries AS (
    SELECT page, fetched_at, unnest(j.results) AS r, generate_subscripts(j.results, 1) AS pos
    FROM (SELECT page, fetched_at, from_json(body, '{"results":[{"name":"VARCHAR","slug":"VARCHAR"}]}') AS j
          FROM marketplace_pages)
), latest AS (SELECT page, max(fetched_at) AS fetched_at FROM marketplace_pages GROUP BY page),
current_entries AS (
    SELECT e.page, e.pos, e.r.slug AS slug FROM entries e JOIN latest USING (page, fetched_at) WHERE e.r.slug IS NOT NULL
), first_place AS (
    SELECT slug, min(page) AS page, arg_min(pos, (page, pos)) AS pos FROM current_entries GROUP BY slug
), kept AS (
    SELECT f.page, f.pos, n.name, n.slug, n.owner, n.repo, n.stars
    FROM first_place f JOIN @normalize_actions@ AS n USING (slug)
    ORDER BY f.page, f.pos
    LIMIT 9900
)
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, name, slug) AS INTEGER) AS rank,
       name, slug, owner || '/' || repo AS action_key, stars
FROM kept

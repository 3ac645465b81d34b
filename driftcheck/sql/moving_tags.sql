-- Tags seen with more than one SHA: the earliest and the latest.
WITH elements AS (
    SELECT action_name, page, fetched_at, unnest(j) AS e, generate_subscripts(j, 1) AS pos
    FROM (SELECT action_name, page, fetched_at, from_json(body, '[{"name":"VARCHAR","commit":{"sha":"VARCHAR"}}]') AS j
          FROM tag_pages)
), valid AS (
    SELECT action_name, page, fetched_at, pos, e.name AS tag, e."commit".sha AS commit_sha
    FROM elements WHERE length(e.name) > 0 AND length(e."commit".sha) > 0
)
SELECT action_name, tag, count(DISTINCT commit_sha) AS n_shas,
       arg_min(commit_sha, (fetched_at, page, pos)) AS first_sha,
       arg_max(commit_sha, (fetched_at, -page, -pos)) AS latest_sha
FROM valid
GROUP BY action_name, tag
HAVING count(DISTINCT commit_sha) > 1

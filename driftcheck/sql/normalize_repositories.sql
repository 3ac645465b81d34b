-- One row per repository from search pages: the latest fetch wins, then the
-- larger request id, then the later position in the items array.
WITH pages AS (
    SELECT request_id, fetched_at,
           from_json(body, '{"items":[{"full_name":"VARCHAR","clone_url":"VARCHAR","stargazers_count":"INTEGER","archived":"BOOLEAN","fork":"BOOLEAN","pushed_at":"VARCHAR","size":"INTEGER","default_branch":"VARCHAR"}]}') AS j
    FROM repo_pages
), items AS (
    SELECT request_id, fetched_at, unnest(j.items) AS it, generate_subscripts(j.items, 1) AS pos
    FROM pages
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY it.full_name ORDER BY fetched_at DESC, request_id DESC, pos DESC) AS rn
    FROM items
    WHERE it.full_name IS NOT NULL
)
SELECT it.full_name AS repo_full_name,
       it.clone_url AS clone_url,
       it.stargazers_count AS stars,
       it.archived AS archived,
       CASE WHEN regexp_full_match(it.pushed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
            THEN try_strptime(it.pushed_at, '%Y-%m-%dT%H:%M:%SZ') END AS pushed_at,
       it.fork AS fork,
       it.size AS size,
       it.default_branch AS default_branch,
       fetched_at AS checked_at
FROM ranked
WHERE rn = 1

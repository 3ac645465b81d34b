-- Latest element per open PR, joined to its distinct workflow files.
WITH prs AS (
    SELECT repo_full_name, page, fetched_at, unnest(j) AS pr, generate_subscripts(j, 1) AS pos
    FROM (SELECT repo_full_name, page, fetched_at,
                 from_json(body, '[{"number":"INTEGER","title":"VARCHAR","html_url":"VARCHAR","user":{"login":"VARCHAR"}}]') AS j
          FROM open_prs)
), latest AS (
    SELECT repo_full_name, pr.number AS number, arg_max(pr, (fetched_at, page, pos)) AS pr
    FROM prs WHERE pr.number IS NOT NULL GROUP BY repo_full_name, pr.number
), files AS (
    SELECT DISTINCT repo_full_name, number, f.filename AS file_modified
    FROM (SELECT repo_full_name, number, unnest(from_json(body, '[{"filename":"VARCHAR"}]')) AS f FROM pr_files)
    WHERE starts_with(f.filename, '.github/workflows/') AND (ends_with(f.filename, '.yml') OR ends_with(f.filename, '.yaml'))
)
SELECT f.repo_full_name, f.number, f.file_modified, l.pr.title AS title, l.pr.html_url AS html_url, l.pr."user".login AS author
FROM files f JOIN latest l USING (repo_full_name, number)

-- Distinct open PRs and distinct workflow PRs per repository with open-PR pages.
WITH numbers AS (
    SELECT repo_full_name, unnest(from_json(body, '[{"number":"INTEGER"}]')).number AS number FROM open_prs
), repos AS (SELECT DISTINCT repo_full_name FROM open_prs),
opened AS (SELECT repo_full_name, count(DISTINCT number) AS n FROM numbers GROUP BY 1),
touching AS (SELECT repo_full_name, count(DISTINCT number) AS n FROM @workflow_pull_requests@ AS w GROUP BY 1)
SELECT r.repo_full_name, coalesce(o.n, 0) AS open_prs, coalesce(t.n, 0) AS workflow_prs
FROM repos r LEFT JOIN opened o USING (repo_full_name) LEFT JOIN touching t USING (repo_full_name)

-- Corpus repositories that are not eligible, with the first reason.
WITH repos AS (SELECT DISTINCT repo_full_name FROM @read_workflow_files@ AS f),
listed AS (SELECT * FROM @normalize_repositories@ AS n),
reasons AS (
    SELECT r.repo_full_name,
           CASE WHEN l.repo_full_name IS NULL THEN 'not_listed'
                WHEN coalesce(l.archived, true) THEN 'archived'
                WHEN coalesce(l.fork, true) THEN 'fork'
                WHEN l.pushed_at IS NULL OR l.pushed_at < TIMESTAMP '2025-08-01 00:00:00' THEN 'inactive' END AS reason
    FROM repos r LEFT JOIN listed l USING (repo_full_name)
)
SELECT repo_full_name, reason FROM reasons WHERE reason IS NOT NULL

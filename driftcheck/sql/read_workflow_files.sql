-- Latest fetch of every .yml/.yaml file; skipped when that fetch is null or not valid UTF-8.
WITH ranked AS (
    SELECT repo_full_name, path, content, fetched_at,
           row_number() OVER (PARTITION BY repo_full_name, path ORDER BY fetched_at DESC) AS rn
    FROM workflow_files
    WHERE ends_with(path, '.yml') OR ends_with(path, '.yaml')
)
SELECT repo_full_name, path, try(decode(content)) AS content, fetched_at
FROM ranked
WHERE rn = 1 AND try(decode(content)) IS NOT NULL

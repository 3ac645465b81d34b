-- The smallest readable .github/<name> whose lower-cased name is pull_request_template.md.
WITH candidates AS (
    SELECT repo_full_name, path, content, fetched_at,
           row_number() OVER (PARTITION BY repo_full_name, path ORDER BY fetched_at DESC) AS rn
    FROM workflow_files
    WHERE starts_with(path, '.github/') AND NOT contains(substr(path, 9), '/')
      AND lower(substr(path, 9)) = 'pull_request_template.md'
), readable AS (
    SELECT repo_full_name, path, try(decode(content)) AS text FROM candidates WHERE rn = 1 AND try(decode(content)) IS NOT NULL
)
SELECT repo_full_name, min(path) AS path, arg_min(text, path) AS content FROM readable GROUP BY repo_full_name

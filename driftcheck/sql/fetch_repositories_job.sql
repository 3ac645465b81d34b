-- Eligible repositories with no landed file row at all.
SELECT e.repo_full_name, e.clone_url, replace(e.repo_full_name, '/', '_') AS dir_name
FROM @eligible_repositories@ AS e
WHERE e.repo_full_name NOT IN (SELECT DISTINCT repo_full_name FROM workflow_files)

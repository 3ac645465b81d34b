-- Refreshed statuses, one per PR URL (its last line), counted per status.
WITH refreshed AS (
    SELECT r.*, p.owner || '/' || p.repo AS repo_key
    FROM @refresh_ledger@ AS r JOIN @parse_ledger@ AS p USING (line_no)
), latest AS (
    SELECT pr_url, arg_max(new_status, line_no) AS status, arg_max(repo_key, line_no) AS repo_key
    FROM refreshed GROUP BY pr_url
)
SELECT status, count(*) AS n_prs, count(DISTINCT repo_key) AS n_repositories FROM latest GROUP BY status

-- The ledger table (last line per URL) with receipts replacing or adding rows.
WITH tbl AS (
    SELECT arg_max(owner || '/' || repo, line_no) AS repo_full_name, pr_url, NULL::VARCHAR AS branch_name,
           arg_max(date, line_no)::TIMESTAMP AS created_at, arg_max(status, line_no) AS status
    FROM @parse_ledger@ AS p GROUP BY pr_url
), batch AS (
    SELECT arg_max(repo_full_name, asked_at) AS repo_full_name, pr_url, arg_max(branch_name, asked_at) AS branch_name,
           max(asked_at) AS created_at, arg_max(pr_state, asked_at) AS status
    FROM review_log WHERE pr_url IS NOT NULL GROUP BY pr_url
)
SELECT * FROM tbl WHERE pr_url NOT IN (SELECT pr_url FROM batch)
UNION ALL
SELECT repo_full_name, pr_url, branch_name, created_at, status FROM batch

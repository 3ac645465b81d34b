-- Prior exclusions plus every ledger repository, stamped with the audit date.
SELECT repo_full_name, excluded_at FROM exclusions
UNION ALL
SELECT DISTINCT p.owner || '/' || p.repo, TIMESTAMP '2026-02-01 00:00:00'
FROM @parse_ledger@ AS p
WHERE p.owner || '/' || p.repo NOT IN (SELECT repo_full_name FROM exclusions)

-- Not archived, not a fork, pushed on or after 2025-08-01 (six months before 2026-02-01).
SELECT *
FROM @normalize_repositories@ AS r
WHERE r.archived = false AND r.fork = false AND r.pushed_at >= TIMESTAMP '2025-08-01 00:00:00'

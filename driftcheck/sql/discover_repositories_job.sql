-- The 10000 most-starred repositories with at least one star, with every repository column.
SELECT CAST(row_number() OVER (ORDER BY stars DESC, repo_full_name) AS INTEGER) AS rank, r.*
FROM @normalize_repositories@ AS r
WHERE stars >= 1
QUALIFY rank <= 10000

-- The 10000 most-starred repositories with at least one star.
SELECT CAST(row_number() OVER (ORDER BY stars DESC, repo_full_name) AS INTEGER) AS rank, repo_full_name, stars
FROM @normalize_repositories@ AS r
WHERE stars >= 1
QUALIFY rank <= 10000

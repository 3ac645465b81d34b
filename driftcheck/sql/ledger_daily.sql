-- PRs per day (one per URL, its first line with a date), densely ranked busiest first.
WITH firsts AS (
    SELECT pr_url, arg_min(date, line_no) AS date FROM @parse_ledger@ AS p WHERE date IS NOT NULL GROUP BY pr_url
)
SELECT date, count(*) AS n_prs, CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS day_rank
FROM firsts GROUP BY date

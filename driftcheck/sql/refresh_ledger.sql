-- New status from the latest successful lookup; without one the old status stays.
WITH lookups AS (
    SELECT owner, repo, number, arg_max(body, (fetched_at, body)) AS body
    FROM pr_details WHERE http_status = 200 GROUP BY owner, repo, number
), status AS (
    SELECT owner, repo, number,
           CASE WHEN coalesce(json_extract(body, '$.merged')::BOOLEAN, false) THEN 'merged'
                ELSE coalesce(json_extract_string(body, '$.state'), 'unknown') END AS looked_up
    FROM lookups
)
SELECT p.line_no, p.pr_url, p.status AS old_status,
       CASE WHEN s.looked_up IS NOT NULL THEN s.looked_up ELSE p.status END AS new_status,
       CASE WHEN s.looked_up IS NOT NULL THEN p.status IS DISTINCT FROM s.looked_up ELSE false END AS changed
FROM @parse_ledger@ AS p LEFT JOIN status s USING (owner, repo, number)

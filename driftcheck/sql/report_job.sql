-- Every ledger line; PR rows whose looked-up status differs get the fifth part replaced.
WITH lookups AS (
    SELECT owner, repo, number, arg_max(body, (fetched_at, body)) AS body
    FROM pr_details WHERE http_status = 200 GROUP BY owner, repo, number
), status AS (
    SELECT owner, repo, number,
           CASE WHEN coalesce(json_extract(body, '$.merged')::BOOLEAN, false) THEN 'merged'
                ELSE coalesce(json_extract_string(body, '$.state'), 'unknown') END AS looked_up
    FROM lookups
), pr_lines AS (
    SELECT p.line_no, s.looked_up FROM @parse_ledger@ AS p JOIN status s USING (owner, repo, number)
), lines AS (
    SELECT t.line_no, t.text, p.looked_up, string_split(t.text, '|') AS parts
    FROM tracker_lines t LEFT JOIN pr_lines p USING (line_no)
), flagged AS (
    SELECT *, coalesce(looked_up IS NOT NULL AND len(parts) >= 5 AND trim(parts[5]) IS DISTINCT FROM looked_up, false) AS changed
    FROM lines
)
SELECT line_no,
       CASE WHEN changed THEN array_to_string(list_concat(parts[1:4], [' ' || looked_up || ' '], parts[6:]), '|') ELSE text END AS text,
       changed
FROM flagged

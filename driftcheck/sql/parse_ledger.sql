-- Ledger lines with a PR link on hub.example.com, split into their cells.
WITH counted AS (
    SELECT line_no, text, string_split(text, '|') AS parts,
           regexp_extract(text, '\[.*?\]\((https://hub\.example\.com/([^/]+)/([^/]+)/pull/([0-9]+))\)',
                          ['url', 'owner', 'repo', 'number']) AS m
    FROM tracker_lines
    WHERE starts_with(trim(text), '|') AND contains(text, 'hub.example.com')
)
SELECT line_no, m.url AS pr_url, m.owner AS owner, m.repo AS repo, TRY_CAST(m.number AS INTEGER) AS number,
       CASE WHEN regexp_full_match(trim(parts[2]), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(parts[2]), '%Y-%m-%d')::DATE END AS date,
       trim(parts[3]) AS repo_cell,
       CASE WHEN len(parts) >= 5 THEN trim(parts[5]) END AS status
FROM counted
WHERE m.url <> ''

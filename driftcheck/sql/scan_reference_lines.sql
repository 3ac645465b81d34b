-- Lines split as str.splitlines does; the leftmost uses-line match of each line.
WITH files AS (
    SELECT repo_full_name, path,
           regexp_split_to_array(content, '\r\n|[\n\r\x0B\f\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]') AS parts
    FROM @read_workflow_files@ AS f
), lines AS (
    SELECT repo_full_name, path, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number FROM files
), matched AS (
    SELECT repo_full_name, path, line_number,
           regexp_extract(line,
               'uses:[\t\x0B\f \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+([A-Za-z0-9_-]+/[A-Za-z0-9_-]+)@([A-Za-z0-9_.-]+)',
               ['action_name', 'action_version']) AS m
    FROM lines
    WHERE contains(line, 'uses:')
)
SELECT repo_full_name, path, CAST(line_number AS INTEGER) AS line_number, m.action_name AS action_name, m.action_version AS action_version
FROM matched
WHERE m.action_name <> ''

-- The ref's object SHA from its latest good lookup, else the tag's commit SHA.
WITH ok AS (
    SELECT action_name, tag, kind, fetched_at,
           CASE kind WHEN 'ref' THEN json_extract_string(body, '$.object.sha')
                     WHEN 'tag' THEN json_extract_string(body, '$.commit.sha') END AS sha
    FROM ref_lookups
    WHERE http_status = 200
), best AS (
    SELECT action_name, tag,
           arg_max(sha, fetched_at) FILTER (WHERE kind = 'ref' AND sha IS NOT NULL) AS ref_sha,
           arg_max(sha, fetched_at) FILTER (WHERE kind = 'tag' AND sha IS NOT NULL) AS tag_sha
    FROM ok GROUP BY action_name, tag
), pairs AS (SELECT DISTINCT action_name, tag FROM ref_lookups)
SELECT p.action_name, p.tag, coalesce(b.ref_sha, b.tag_sha) AS commit_sha,
       CASE WHEN b.ref_sha IS NOT NULL THEN 'ref' WHEN b.tag_sha IS NOT NULL THEN 'tag' END AS source
FROM pairs p LEFT JOIN best b USING (action_name, tag)

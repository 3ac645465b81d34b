-- Catalogue rows with a major version, ranked by stars (nulls last), then name.
SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS LAST, name) AS INTEGER) AS rank,
       name, owner || '/' || repo AS action_key, stars, latest_version, latest_major_version
FROM @normalize_actions@ AS c
WHERE latest_major_version IS NOT NULL

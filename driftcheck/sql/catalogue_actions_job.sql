-- The catalogue snapshot: normalized actions without the slug, with an empty commit SHA.
SELECT name, owner, repo, stars, latest_version, latest_major_version, NULL::VARCHAR AS commit_sha, checked_at
FROM @normalize_actions@ AS c

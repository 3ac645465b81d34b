-- Versioned action keys with any stored tag are skipped, the others pending.
SELECT v.action_key,
       CASE WHEN v.action_key IN (SELECT action_name FROM @normalize_tags@ AS t) THEN 'skipped' ELSE 'pending' END AS status
FROM (SELECT DISTINCT action_key FROM @versioned_actions@ AS x WHERE action_key IS NOT NULL) AS v

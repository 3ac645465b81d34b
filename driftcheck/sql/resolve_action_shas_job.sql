-- With no stored tags every versioned action is pending: its normalized tags make the table.
SELECT t.action_name, t.tag, t.commit_sha
FROM @normalize_tags@ AS t
WHERE t.action_name IN (SELECT action_key FROM @versioned_actions@ AS v WHERE action_key IS NOT NULL)

-- Action keys listed more than once and whether their majors disagree.
SELECT owner || '/' || repo AS action_key,
       count(*) AS n_rows,
       list_sort(list(name)) AS names,
       list_sort(list(DISTINCT latest_major_version) FILTER (WHERE latest_major_version IS NOT NULL)) AS majors,
       count(DISTINCT latest_major_version) > 1 AS conflicting
FROM @normalize_actions@ AS c
WHERE owner IS NOT NULL AND repo IS NOT NULL
GROUP BY 1
HAVING count(*) > 1

SELECT feature_name,
       CASE WHEN feature_name LIKE '%flag' THEN 'int'
            WHEN feature_name = 'manager_changes_2yr' THEN 'bigint'
            ELSE 'double' END AS dtype,
       count(employee_id) - count(value) AS null_count,
       round_even(10000 * null_count / nullif(count(employee_id), 0), 0) / 100 AS null_pct,
       round_even(avg(value), 4) AS mean,
       round_even(stddev_samp(value), 4) AS std,
       min(value) AS min_value,
       max(value) AS max_value
FROM (
    -- The outer join keeps every feature listed when there are no profiles.
    SELECT employee_id, COLUMNS(* EXCLUDE (employee_id, anchor))::DOUBLE
    FROM (SELECT 1 AS anchor) LEFT JOIN {{build_all_features}} ON true
)
UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (employee_id))))
GROUP BY feature_name

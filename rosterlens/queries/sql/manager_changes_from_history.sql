SELECT employee_id, count(DISTINCT manager_id) AS managers,
       managers - 1 AS manager_changes_2yr, (managers > 1)::INT AS manager_change_flag
FROM manager_history
WHERE manager_id IS NOT NULL AND change_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY employee_id

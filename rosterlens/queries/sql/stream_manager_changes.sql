SELECT employee_id, count(DISTINCT manager_id) - 1 AS manager_changes_2yr,
       (manager_changes_2yr > 0)::INT AS manager_change_flag, max(change_date) AS last_change_date
FROM manager_history
WHERE manager_id IS NOT NULL AND change_date >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
GROUP BY employee_id

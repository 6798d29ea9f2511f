SELECT employee_id, manager_id, change_date, recorded_at, count(*) AS copies
FROM manager_history
GROUP BY ALL

WITH RECURSIVE descent AS (
    SELECT employee_id, employee_id AS top_id, 0 AS depth
    FROM employees
    WHERE manager_id IS NULL OR manager_id = employee_id
       OR manager_id NOT IN (SELECT employee_id FROM employees)
    UNION ALL
    SELECT report.employee_id, top_id, depth + 1
    FROM descent JOIN employees AS report ON report.manager_id = descent.employee_id
    WHERE report.employee_id <> report.manager_id
)
SELECT employee_id, top_id, depth, top_id IS NULL AS unresolved
FROM employees LEFT JOIN descent USING (employee_id)

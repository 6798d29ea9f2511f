WITH RECURSIVE above(person, superior) AS (
    SELECT employee_id, manager_id FROM employees
    UNION
    SELECT person, manager_id FROM above JOIN employees ON employee_id = superior
)
SELECT superior AS manager_id,
       count(*) FILTER (employees.manager_id = superior) AS direct_reports,
       count(*) AS org_size,
       count(is_active) AS headcount,
       count(*) FILTER (NOT is_active) AS attritions,
       round_even(10000 * attritions / nullif(headcount, 0), 0) / 10000 AS attrition_rate
FROM above JOIN employees ON employee_id = person
WHERE person <> superior AND superior IN (SELECT employee_id FROM employees)
GROUP BY superior

-- Employees of known status, and the end of their observed service.
SELECT employee_id, (NOT is_active)::INT AS attrition,
       coalesce(CASE WHEN NOT is_active THEN term_date END,
                TIMESTAMPTZ '2025-01-01 00:00:00+00') AS ended_at
FROM employees
WHERE is_active IS NOT NULL

WITH newest AS (
    SELECT department, is_active
    FROM {{parse_export_fields}}
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY exported_at DESC) = 1
)
SELECT department, count(*) AS headcount, count(*) FILTER (NOT is_active) AS attritions,
       round_even(10000 * attritions / headcount, 0) / 10000 AS attrition_rate
FROM newest
WHERE department IS NOT NULL AND is_active IS NOT NULL
GROUP BY department

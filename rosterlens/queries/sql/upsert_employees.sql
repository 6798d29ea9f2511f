SELECT * EXCLUDE (notes)
FROM {{parse_export_fields}}
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY exported_at DESC) = 1
UNION ALL BY NAME
SELECT * FROM {{_employees}} WHERE employee_id NOT IN (SELECT employee_id FROM employee_export)

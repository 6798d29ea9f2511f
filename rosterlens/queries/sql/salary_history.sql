WITH observations AS (
    SELECT employee_id, exported_at AS valid_from, salary FROM {{parse_export_fields}}
    UNION
    SELECT employee_id, NULL, salary FROM {{_employees}}
), runs AS (
    SELECT *
    FROM observations
    WHERE salary IS NOT NULL
    QUALIFY salary IS DISTINCT FROM
        lag(salary) OVER (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
)
SELECT employee_id, (row_number() OVER in_time)::INT AS period, salary, valid_from,
       lead(valid_from) OVER in_time AS valid_to,
       CASE WHEN lag(salary) OVER in_time > 0
            THEN 100 * (salary / lag(salary) OVER in_time - 1) END AS raise_percent
FROM runs
WINDOW in_time AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)

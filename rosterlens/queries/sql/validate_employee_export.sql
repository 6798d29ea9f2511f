WITH fields AS (
    SELECT employee_id, exported_at, field_name, raw_value
    FROM (SELECT DISTINCT * EXCLUDE (notes, manager_id) FROM employee_export)
    UNPIVOT INCLUDE NULLS
        (raw_value FOR field_name IN (COLUMNS(* EXCLUDE (employee_id, exported_at))))
), readable AS (
    UNPIVOT (
        SELECT employee_id, exported_at, COLUMNS(* EXCLUDE (employee_id, exported_at))::VARCHAR
        FROM {{stream_clean_export}}
    ) ON COLUMNS(* EXCLUDE (employee_id, exported_at)) INTO NAME field_name VALUE parsed
), checked AS (
    SELECT employee_id, exported_at, field_name, raw_value, TRY_CAST(parsed AS DOUBLE) AS amount,
           CASE WHEN coalesce(trim(raw_value, ' '), '') = '' THEN
                    CASE WHEN field_name IN ('level', 'department', 'gender', 'hire_date',
                                             'is_active', 'salary') THEN 'missing' END
                WHEN field_name IN ('level', 'department', 'gender') THEN
                    CASE WHEN [field_name, raw_value] NOT IN (
                        SELECT [field_name, label] FROM category_lists
                    ) THEN 'unknown_label' END
                WHEN parsed IS NULL THEN 'unparseable'
                WHEN (field_name LIKE 'rating%' AND amount NOT BETWEEN 1 AND 5)
                  OR (field_name = 'satisfaction_score' AND amount NOT BETWEEN 1 AND 10)
                  OR (field_name IN ('salary', 'manager_changes') AND amount < 0)
                THEN 'out_of_range'
           END AS problem
    FROM fields LEFT JOIN readable USING (employee_id, exported_at, field_name)
)
SELECT employee_id, exported_at, field_name, problem, raw_value
FROM checked
WHERE problem IS NOT NULL

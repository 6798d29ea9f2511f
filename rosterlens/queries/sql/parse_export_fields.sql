WITH typed AS (
    SELECT employee_id, manager_id, exported_at,
           nullif(COLUMNS('level|department|gender|notes'), ''),
           CASE WHEN lower(trim(is_active, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim(is_active, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false
           END AS is_active,
           timezone('UTC', TRY_CAST(regexp_extract(
               trim(COLUMNS('_date$'), ' '),
               '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?$'
           ) AS TIMESTAMP)),
           TRY_CAST(regexp_extract(
               trim(COLUMNS('salary|rating_.|manager_changes|satisfaction_score'), ' '),
               '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DOUBLE).nullif('inf'::DOUBLE).nullif('-inf'::DOUBLE)
    FROM employee_export
)
SELECT employee_id, level, department, gender, hire_date, is_active, term_date, salary,
       rating_1, rating_2, rating_3, last_promotion_date, manager_id, manager_changes,
       satisfaction_score, last_survey_date, notes, exported_at
FROM typed

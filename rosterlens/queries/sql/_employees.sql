-- The employee table with non-finite numbers as null.
SELECT employee_id, level, department, gender, hire_date, is_active, term_date,
       last_promotion_date, manager_id, last_survey_date,
       CASE WHEN isfinite(COLUMNS('salary|rating_.|manager_changes|satisfaction_score'))
            THEN COLUMNS('salary|rating_.|manager_changes|satisfaction_score') END
FROM employees

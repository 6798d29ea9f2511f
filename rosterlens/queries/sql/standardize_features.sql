WITH marked AS (
    SELECT * EXCLUDE (department, level, gender, tenure_band, attrition),
           (attrition + age + years_at_company + salary + employee_satisfaction
            + last_performance_rating + promotions_last_5_years + years_since_last_promotion
            + work_accidents + training_hours + manager_changes) IS NOT NULL AS is_usable
    FROM {{_cases}}
)
SELECT employee_id, is_usable,
       (COLUMNS(* EXCLUDE (employee_id, is_usable))
        - avg(COLUMNS(* EXCLUDE (employee_id, is_usable))) FILTER (is_usable) OVER ())
       / coalesce(nullif(
           stddev_pop(COLUMNS(* EXCLUDE (employee_id, is_usable))) FILTER (is_usable) OVER (), 0
       ), 1)
FROM marked

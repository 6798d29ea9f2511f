WITH signals AS (
    SELECT employee_id, unnest([0.45, 0.25, 0.15, 0.15])::DOUBLE AS weight,
           unnest([(employee_satisfaction - 1) / 9, (last_performance_rating - 1) / 4,
                   training_hours / 60, 1 - years_since_last_promotion / 5]) AS strength
    FROM {{_cases}}
), engagement AS (
    SELECT employee_id,
           sum(weight * least(greatest(strength, 0), 1)) / sum(weight) AS engagement_score
    FROM signals
    WHERE strength IS NOT NULL
    GROUP BY employee_id
), features AS (
    SELECT employee_id, age, years_at_company, salary, employee_satisfaction,
           last_performance_rating, promotions_last_5_years, years_since_last_promotion,
           work_accidents, training_hours, manager_changes, recent_rating, rating_trend, avg_rating,
           rating_volatility, risk.promotion_gap_flag, high_manager_change, salary_below_avg,
           salary_ratio, satisfaction_below_avg, engagement_score, risk_score, labels.attrition
    FROM {{_cases}}
    JOIN (SELECT employee_id, attrition FROM attrition_cases) AS labels USING (employee_id)
    LEFT JOIN engagement USING (employee_id)
    LEFT JOIN {{build_all_features}} USING (employee_id)
    LEFT JOIN {{configured_risk_score}} AS risk USING (employee_id)
)
SELECT *, (attrition IN (0, 1) AND list_count([*COLUMNS(*)]) = 23) IS TRUE AS trainable
FROM features

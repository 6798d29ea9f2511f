WITH profiles AS (
    SELECT * EXCLUDE (avg_rating, rating_trend, rating_volatility),
           level AS job_level,
           rating_1 AS performance_rating_1,
           rating_2 AS performance_rating_2,
           rating_3 AS performance_rating_3,
           months_since_promotion::DOUBLE AS months_since_last_promotion,
           manager_changes AS num_manager_changes_2yr
    FROM {{preprocess_employees}}
)
SELECT employee_id, level, department, gender, hire_date, is_active, term_date, salary,
       rating_1, rating_2, rating_3, last_promotion_date, manager_id, manager_changes,
       satisfaction_score, last_survey_date, notes, exported_at, tenure_years, tenure_months,
       months_since_promotion, tenure_band, salary_band, (NOT is_active)::INT AS attrition,
       recent_rating, rating_trend, avg_rating, rating_volatility, promotion_gap_months,
       promotion_gap_flag, manager_changes_2yr, manager_change_flag, salary_vs_dept_avg,
       salary_vs_level_avg, salary_equity_ratio, satisfaction_gap, workload_score,
       attrition_risk_score
FROM {{_features}}

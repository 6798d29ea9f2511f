SELECT employee_id, salary_vs_dept_avg AS salary_ratio, promotion_gap_flag,
       (manager_changes_2yr >= 2)::INT AS high_manager_change,
       low_pay AS salary_below_avg, low_satisfaction AS satisfaction_below_avg,
       (0.25 * promotion_gap_flag
        + 0.15 * (high_manager_change + low_pay + low_satisfaction + low_rating)
        + 0.10 * declining_rating + 0.05 * volatile_rating)::DOUBLE AS risk_score
FROM {{_profile_features}}

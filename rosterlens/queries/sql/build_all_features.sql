SELECT employee_id,
       recent_rating, rating_trend, avg_rating, rating_volatility, promotion_gap_months,
       promotion_gap_flag, manager_changes_2yr, manager_change_flag, salary_vs_dept_avg,
       salary_vs_level_avg, salary_equity_ratio, satisfaction_gap, workload_score,
       attrition_risk_score
FROM {{_profile_features}}

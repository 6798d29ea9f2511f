SELECT employee_id, department_mean, level_mean, peer_median,
       salary_vs_dept_avg, salary_vs_level_avg, salary_equity_ratio
FROM {{_profile_features}}

SELECT scored.department,
       row_number() OVER (
           PARTITION BY scored.department ORDER BY attrition_risk_score DESC, employee_id
       )::INT AS risk_rank,
       employee_id, job_level, manager_id, attrition_risk_score
FROM {{_profile_features}} AS scored JOIN employees USING (employee_id)
WHERE is_active AND scored.department IS NOT NULL
QUALIFY risk_rank <= 25

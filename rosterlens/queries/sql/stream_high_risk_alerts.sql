SELECT employee_id, department, job_level, attrition_risk_score
FROM {{_profile_features}}
WHERE attrition_risk_score >= 50

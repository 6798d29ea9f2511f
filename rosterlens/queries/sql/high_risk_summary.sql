SELECT if(grouping(department) = 1, 'all', 'department') AS scope,
       if(grouping(department) = 1, 'all', department) AS department,
       count(*) AS employees, avg(attrition_risk_score) AS mean_risk_score,
       count(*) FILTER (attrition_risk_score >= 50) AS high_risk,
       count(*) FILTER (attrition_risk_score >= 50) / nullif(count(*), 0) AS high_risk_share
FROM {{_profile_features}} AS scored
GROUP BY ROLLUP (scored.department)
HAVING grouping(scored.department) = 1 OR scored.department IS NOT NULL

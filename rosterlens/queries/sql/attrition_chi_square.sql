WITH pairs AS (
    SELECT dimension AS test, group_value AS down, attrition AS across
    FROM {{_case_groups}}
    WHERE attrition IS NOT NULL
)
SELECT test AS feature,
       coalesce(max(rows_used), 0) AS rows_used,
       round(coalesce(max(chi2), 0), 4) AS chi2,
       coalesce(max(dof), 0) AS degrees_of_freedom,
       round(coalesce(max(p), 1), 6) AS p_value,
       coalesce(max(p), 1) < 0.05 AS significant_at_005
FROM (SELECT unnest(['department', 'level', 'gender', 'tenure_band']) AS test)
LEFT JOIN {{_independence}} USING (test)
GROUP BY test

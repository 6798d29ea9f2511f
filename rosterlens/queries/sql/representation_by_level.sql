WITH pairs AS (
    SELECT 'all' AS test, gender AS down, job_level AS across
    FROM pay_records
    WHERE gender IS NOT NULL AND job_level IS NOT NULL
)
SELECT down AS gender, across AS job_level, observed, expected,
       CASE WHEN dof > 0 THEN round(chi2, 4) END AS chi2,
       dof AS degrees_of_freedom,
       CASE WHEN dof > 0 THEN round(p, 4) END AS p_value,
       p < 0.05 AS significant
FROM {{_independence}}

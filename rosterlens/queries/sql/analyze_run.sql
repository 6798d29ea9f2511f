WITH pairs AS (
    UNPIVOT (
        SELECT department, level, gender, tenure_band, (NOT is_active)::INT AS across
        FROM {{preprocess_employees}}
        WHERE is_active IS NOT NULL
    ) ON department, level, gender, tenure_band INTO NAME test VALUE down
), tested AS (
    SELECT test AS dimension, down AS group_value, sum(observed)::BIGINT AS headcount,
           sum(observed * across)::BIGINT AS attritions,
           max(chi2) AS chi2, max(dof) AS dof, max(p) AS p
    FROM {{_independence}}
    GROUP BY test, down
)
SELECT dimension, group_value, headcount, attritions,
       round_even(10000 * attritions / headcount, 0) / 10000 AS attrition_rate,
       round(chi2, 4) AS chi2, dof, round(p, 6) AS p_value,
       CASE WHEN dimension <> 'tenure_band' THEN round_even(
           max(attritions / headcount) OVER whole
               / nullif(min(attritions / headcount) OVER whole, 0), 3
       ) END AS bias_ratio
FROM tested
WINDOW whole AS (PARTITION BY dimension)

WITH pairs AS (
    SELECT * FROM (
        SELECT unnest(['gender', 'department', 'job_level', 'tenure_band']) AS test,
               unnest([gender, department, job_level, tenure_band]) AS down, promoted AS across
        FROM pay_records LEFT JOIN {{employee_tenure}} USING (employee_id)
    )
    WHERE down IS NOT NULL AND across IS NOT NULL
), tests AS (
    SELECT test, max(chi2) AS pearson, max(dof) AS degrees_of_freedom, max(p) AS p_value
    FROM {{_independence}}
    GROUP BY test
), compared AS (
    SELECT *, min(positives / records) OVER dimension AS lowest,
           max(positives / records) OVER dimension AS highest,
           first(down) OVER by_size AS compared_with,
           first(records) OVER by_size AS other_records,
           first(positives) OVER by_size AS other_positives
    FROM (
        SELECT test, down, count(*) AS records, count(*) FILTER (across) AS positives
        FROM pairs
        GROUP BY test, down
    )
    WINDOW dimension AS (PARTITION BY test),
           by_size AS (PARTITION BY test ORDER BY records DESC, down)
), z_tests AS (
    WITH statistics AS (
        SELECT *, (positives + other_positives) / (records + other_records) AS pooled,
               CASE WHEN down = compared_with THEN NULL
                    WHEN pooled IN (0, 1) THEN 0
                    ELSE (positives / records - other_positives / other_records)
                         / sqrt(pooled * (1 - pooled) * (1 / records + 1 / other_records)) END AS z,
               z * z AS chi2, 1 AS dof
        FROM compared
    )
    SELECT * FROM {{_chi_square_tail}}
)
SELECT test AS dimension, down AS group_value, records, positives,
       round_even(10000 * positives / records, 0) / 10000 AS rate,
       round_even(round(1000 * highest / nullif(lowest, 0), 8), 0) / 1000 AS bias_ratio,
       round_even(round(1000 * lowest / nullif(highest, 0), 8), 0) / 1000 AS impact_ratio,
       (round(lowest / nullif(highest, 0), 12) < 0.8) IS TRUE AS potential_adverse_impact,
       round(pearson, 4) AS chi2, degrees_of_freedom, round(p_value, 6) AS p_value,
       compared_with, round(z, 4) AS z_stat, round(p, 4) AS z_p_value
FROM z_tests JOIN tests USING (test)

SELECT * REPLACE (
           coalesce(salary, CASE WHEN level IS NOT NULL
                                 THEN median(salary) OVER (PARTITION BY level) END) AS salary,
           coalesce(satisfaction_score, median(satisfaction_score) OVER ()) AS satisfaction_score
       ),
       round(floor((epoch(DATE '2025-01-01') - epoch(hire_date)) / 86400) / 365.25, 2)
           AS tenure_years
FROM {{stream_clean_export}}

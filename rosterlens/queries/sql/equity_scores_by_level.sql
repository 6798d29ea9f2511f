-- With the level as the only factor, the least-squares fit is the mean of each level.
WITH paid AS (
    SELECT *,
           coalesce(job_level, min(job_level) OVER ()) AS category,
           count(DISTINCT job_level) OVER () AS levels
    FROM {{_pay}}
    WHERE salary IS NOT NULL
)
SELECT record_id, gender, job_level, salary,
       avg(salary) OVER (PARTITION BY category) AS expected_salary,
       CASE WHEN levels > 1 AND abs(expected_salary) > 0.01
            THEN round_even(salary / expected_salary * 10000, 0) / 10000 END AS equity_score,
       CASE WHEN equity_score <= 0.95 THEN 'underpaid'
            WHEN equity_score <= 1.05 THEN 'fair'
            WHEN equity_score > 1.05 THEN 'overpaid'
            ELSE 'unknown' END AS status
FROM paid

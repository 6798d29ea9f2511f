SELECT *,
       round_even(100 * (max(mean_salary) OVER () - mean_salary)
                  / nullif(max(mean_salary) OVER (), 0), 2) AS gap_percent
FROM (
    SELECT gender, avg(salary) AS mean_salary, median(salary) AS median_salary,
           stddev_samp(salary) AS std_salary, count(salary) AS salary_count
    FROM {{_pay}}
    WHERE gender IS NOT NULL
    GROUP BY gender
)

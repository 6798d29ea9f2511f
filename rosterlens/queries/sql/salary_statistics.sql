WITH cases AS {{_cases}}
SELECT 'overall' AS scope, 'all' AS department, count(salary) AS salary_count,
       avg(salary) AS mean_salary, median(salary) AS median_salary,
       stddev_samp(salary) AS std_salary,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM cases
UNION ALL
SELECT 'department', department, count(salary), round_even(avg(salary), 0),
       round_even(median(salary), 0), round_even(stddev_samp(salary), 0), min(salary), max(salary)
FROM cases
WHERE department IS NOT NULL
GROUP BY department

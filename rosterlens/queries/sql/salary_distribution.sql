SELECT gender, job_level, avg(salary) AS mean_salary, median(salary) AS median_salary,
       stddev_samp(salary) AS std_salary, min(salary) AS min_salary, max(salary) AS max_salary,
       count(salary) AS salary_count
FROM {{_pay}}
WHERE gender IS NOT NULL AND job_level IS NOT NULL
GROUP BY gender, job_level

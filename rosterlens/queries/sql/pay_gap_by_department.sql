SELECT department,
       count(salary) FILTER (gender = 'Male') AS count_male,
       count(salary) FILTER (gender = 'Female') AS count_female,
       count(salary) FILTER (gender = 'Non-binary') AS count_non_binary,
       avg(salary) FILTER (gender = 'Male') AS mean_male,
       avg(salary) FILTER (gender = 'Female') AS mean_female,
       avg(salary) FILTER (gender = 'Non-binary') AS mean_non_binary,
       round_even(100 * (if(mean_male > mean_female, mean_male, mean_female) - mean_male)
                  / nullif(greatest(mean_male, mean_female), 0), 2) AS gap_percent,
       round_even(100 * (mean_male - mean_female) / nullif(mean_male, 0), 2) AS gap_vs_male_percent
FROM {{_pay}}
WHERE department IS NOT NULL AND gender IS NOT NULL
GROUP BY department

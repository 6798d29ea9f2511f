-- A cut point lies strictly below a salary exactly if its position lies before that salary's rank.
SELECT employee_id, salary,
       CASE WHEN salary IS NOT NULL THEN ['P0-20', 'P20-40', 'P40-60', 'P60-80', 'P80-100'][
           1 + len([fifth FOR fifth IN [1, 2, 3, 4] IF fifth * (salaries - 1) < 5 * lower_salaries])
       ] END AS salary_band
FROM (
    SELECT *, count(salary) OVER () AS salaries,
           rank() OVER (ORDER BY salary NULLS LAST) - 1 AS lower_salaries
    FROM {{_employees}}
)

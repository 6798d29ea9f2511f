SELECT count(*) AS total_employees,
       round_even(10000 * sum(attrition) / count(attrition), 0) / 10000 AS overall_attrition_rate,
       round_even(avg(employee_satisfaction), 2) AS avg_satisfaction,
       round_even(avg(years_at_company), 2) AS avg_tenure,
       round_even(avg(salary), 0) AS avg_salary
FROM {{_cases}}

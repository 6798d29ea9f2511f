WITH quartiles AS (
    SELECT *,
           quantile_cont(value, 0.25) OVER (PARTITION BY measure) AS q1,
           quantile_cont(value, 0.75) OVER (PARTITION BY measure) AS q3
    FROM (UNPIVOT (SELECT employee_id, salary, age, training_hours FROM {{_cases}})
          ON salary, age, training_hours INTO NAME measure VALUE value)
)
SELECT employee_id, measure, value,
       q1 - 1.5 * (q3 - q1) AS lower_fence,
       q3 + 1.5 * (q3 - q1) AS upper_fence,
       if(value < lower_fence, 'low', 'high') AS side
FROM quartiles
WHERE value NOT BETWEEN lower_fence AND upper_fence

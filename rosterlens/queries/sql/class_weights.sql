SELECT employee_id, attrition,
       count(*) OVER ()
           / (count(DISTINCT attrition) OVER () * count(*) OVER (PARTITION BY attrition)) AS weight
FROM attrition_cases
WHERE attrition IN (0, 1)

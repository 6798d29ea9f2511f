SELECT coalesce(nullif(concat_ws(',', if(grouping(department) = 0, 'department', NULL),
                                      if(grouping(level) = 0, 'level', NULL),
                                      if(grouping(gender) = 0, 'gender', NULL)), ''),
                'all') AS grouped_by,
       department, level, gender, count(*) AS headcount, sum(attrition)::BIGINT AS attritions,
       round_even(10000 * attritions / headcount, 0) / 10000 AS attrition_rate
FROM attrition_cases
WHERE attrition IN (0, 1)
GROUP BY CUBE (department, level, gender)
HAVING count(*) > 0
   AND (grouping(department) = 1 OR count(department) > 0)
   AND (grouping(level) = 1 OR count(level) > 0)
   AND (grouping(gender) = 1 OR count(gender) > 0)

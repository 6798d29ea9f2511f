WITH given AS {{_employees}},
modes AS (
    SELECT field, category
    FROM (UNPIVOT (SELECT level, department, gender FROM given)
          ON level, department, gender INTO NAME field VALUE category)
    GROUP BY field, category
    QUALIFY row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, category) = 1
), complete AS (
    SELECT employee_id,
           coalesce(level, (SELECT category FROM modes WHERE field = 'level')) AS level,
           coalesce(department, (SELECT category FROM modes WHERE field = 'department'))
               AS department,
           coalesce(gender, (SELECT category FROM modes WHERE field = 'gender')) AS gender,
           coalesce(salary, CASE WHEN given.level IS NOT NULL
                                 THEN median(salary) OVER (PARTITION BY given.level) END) AS salary,
           coalesce(satisfaction_score, median(satisfaction_score) OVER ()) AS satisfaction_score,
           list_count([level, department, gender]) + list_count([salary, satisfaction_score]) AS had
    FROM given
)
SELECT * EXCLUDE (had),
       (list_count([level, department, gender])
           + list_count([salary, satisfaction_score]) - had)::INT
           AS filled
FROM complete

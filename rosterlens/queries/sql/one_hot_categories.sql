WITH known AS (
    SELECT list(DISTINCT level ORDER BY level) FILTER (level IS NOT NULL) AS levels,
           list(DISTINCT department ORDER BY department) FILTER (department IS NOT NULL)
               AS departments,
           list(DISTINCT gender ORDER BY gender) FILTER (gender IS NOT NULL) AS genders
    FROM employees
)
SELECT employee_id,
       [((level = x) IS TRUE)::INT FOR x IN coalesce(levels[2:], [])] AS level_flags,
       [((department = x) IS TRUE)::INT FOR x IN coalesce(departments[2:], [])] AS department_flags,
       [((gender = x) IS TRUE)::INT FOR x IN coalesce(genders[2:], [])] AS gender_flags
FROM employees, known

WITH newest AS (
    SELECT DISTINCT ON (employee_id) employee_id, is_active, salary AS after
    FROM {{parse_export_fields}}
    ORDER BY employee_id, exported_at DESC
), raises AS (
    SELECT gender, level, after > salary AS rose, 100 * (after - salary) / salary AS raise
    FROM {{_employees}} JOIN (FROM newest WHERE is_active) USING (employee_id)
    WHERE salary > 0 AND after > 0 AND gender IS NOT NULL
)
SELECT scope, level, gender, count(*) AS headcount, count(*) FILTER (rose) AS raised,
       avg(raise) AS mean_raise_percent, median(raise) AS median_raise_percent,
       max(if(gender = 'Male', median(raise), NULL)) OVER (PARTITION BY scope, level)
           - median(raise) AS median_gap_points
FROM (
    SELECT 'all' AS scope, * REPLACE ('all' AS level) FROM raises
    UNION ALL
    SELECT 'level', * FROM raises WHERE level IS NOT NULL
)
GROUP BY scope, level, gender

WITH salaries AS {{salary_statistics}},
sections(prefix, names, figures) AS (
    SELECT 'overview',
           ['total_employees', 'overall_attrition_rate',
            'avg_satisfaction', 'avg_tenure', 'avg_salary'],
           [total_employees, overall_attrition_rate, avg_satisfaction, avg_tenure, avg_salary]
    FROM {{workforce_overview}}
    UNION ALL
    SELECT 'attrition_by_' || replace(dimension, '_band', '') || '/' || group_value,
           ['attrition_rate', 'attritions', 'headcount'], [attrition_rate, attritions, headcount]
    FROM {{attrition_breakdowns}}
    UNION ALL
    SELECT 'salary_statistics/overall', ['mean', 'median', 'std', 'min', 'max'],
           [mean_salary, median_salary, std_salary, min_salary, max_salary]
    FROM salaries WHERE scope = 'overall'
    UNION ALL
    SELECT 'salary_statistics/by_department/' || department, ['mean', 'median', 'std', 'count'],
           [mean_salary, median_salary, std_salary, salary_count]
    FROM salaries WHERE scope = 'department'
    UNION ALL
    SELECT 'performance_distribution',
           ['mean', 'median', 'std', 'distribution/<2.0', 'distribution/2.0-3.0',
            'distribution/3.0-4.0', 'distribution/4.0+'],
           [mean_rating, median_rating, std_rating, below_2, from_2_to_3, from_3_to_4, from_4]
    FROM {{performance_distribution}}
)
SELECT prefix || '/' || unnest(names) AS path, unnest(figures) AS value FROM sections

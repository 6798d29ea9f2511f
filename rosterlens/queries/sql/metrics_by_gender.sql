SELECT *,
       flagged_rate / nullif(max(flagged_rate) OVER (PARTITION BY tool), 0) AS impact_ratio,
       (round(impact_ratio, 12) < 0.8) IS TRUE AS potential_adverse_impact
FROM (
    SELECT tool, gender, count(*) AS cases, avg(predicted) AS flagged_rate,
           coalesce(avg(predicted) FILTER (attrition = 1), 0) AS recall,
           coalesce(avg(predicted) FILTER (attrition = 0), 0) AS false_positive_rate
    FROM {{_scores}} JOIN employees USING (employee_id)
    WHERE gender IS NOT NULL
    GROUP BY tool, gender
)

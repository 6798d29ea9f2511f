WITH rates AS (
    SELECT dimension, group_value, count(*) AS headcount, count(*) FILTER (flagged) AS high_risk,
           high_risk / headcount AS high_risk_rate
    FROM (
        UNPIVOT (
            SELECT gender, department, level, high_risk AS flagged
            FROM {{attrition_risk_score}} JOIN employees USING (employee_id)
        ) ON gender, department, level INTO NAME dimension VALUE group_value
    )
    GROUP BY dimension, group_value
)
SELECT *,
       high_risk_rate / nullif(max(high_risk_rate) OVER (PARTITION BY dimension), 0)
           AS impact_ratio,
       (round(impact_ratio, 12) < 0.8) IS TRUE AS potential_adverse_impact
FROM rates

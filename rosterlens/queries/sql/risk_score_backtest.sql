WITH per_score AS (
    SELECT attrition_risk_score, count(*) AS headcount,
           count(*) FILTER (NOT is_active) AS attritions
    FROM {{_profile_features}} JOIN employees USING (employee_id)
    WHERE is_active IS NOT NULL
    GROUP BY ALL
)
SELECT cut.attrition_risk_score, cut.headcount, cut.attritions,
       cut.attritions / cut.headcount AS attrition_rate,
       sum(above.headcount)::BIGINT AS flagged,
       sum(above.attritions) / sum(above.headcount) AS "precision",
       coalesce(sum(above.attritions) / nullif((SELECT sum(attritions) FROM per_score), 0), 0)
           AS recall
FROM per_score AS cut
JOIN per_score AS above ON above.attrition_risk_score >= cut.attrition_risk_score
GROUP BY cut.attrition_risk_score, cut.headcount, cut.attritions

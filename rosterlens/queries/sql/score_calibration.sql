SELECT tool,
       CASE WHEN probability <= 0 THEN 1
            WHEN probability > 1 THEN 10
            ELSE ceil(probability * 10)::INT END AS band,
       count(*) AS cases,
       avg(probability) AS mean_probability,
       avg(attrition) AS attrition_rate,
       avg((probability - attrition) ** 2) AS brier_score
FROM {{_scores}}
GROUP BY tool, band

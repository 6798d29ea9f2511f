SELECT tool, cases,
       round_even(10000 * correct / cases, 0) / 10000 AS accuracy,
       round_even(10000 * caught / greatest(flagged, 1), 0) / 10000 AS "precision",
       round_even(10000 * caught / greatest(leavers, 1), 0) / 10000 AS recall,
       round_even(20000 * caught / greatest(flagged + leavers, 1), 0) / 10000 AS f1_score
FROM (
    SELECT tool, count(*) AS cases, count(*) FILTER (predicted = attrition) AS correct,
           sum(predicted * attrition) AS caught,
           sum(predicted) AS flagged, sum(attrition) AS leavers
    FROM {{_scores}}
    GROUP BY tool
)

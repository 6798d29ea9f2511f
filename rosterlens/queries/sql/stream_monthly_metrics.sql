SELECT tool, date_trunc('month', timezone('UTC', scored_at))::DATE AS month_start,
       count(*) FILTER (attrition = 1 AND predicted = 1) AS tp,
       count(*) FILTER (attrition = 0 AND predicted = 1) AS fp,
       count(*) FILTER (attrition = 1 AND predicted = 0) AS fn,
       count(*) FILTER (attrition = 0 AND predicted = 0) AS tn,
       round_even(10000 * tp / greatest(tp + fp, 1), 0) / 10000 AS "precision",
       round_even(10000 * tp / greatest(tp + fn, 1), 0) / 10000 AS recall
FROM {{_scores}}
GROUP BY tool, month_start

WITH classes AS (
    SELECT tool, class::VARCHAR AS entry,
           count(*) FILTER (attrition = class) AS support,
           count(*) FILTER (predicted = class) AS guesses,
           count(*) FILTER (attrition = class AND predicted = class) AS hits,
           hits / greatest(guesses, 1) AS p,
           hits / greatest(support, 1) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f,
           avg((attrition = predicted)::INT) AS accuracy
    FROM {{_scores}}, (VALUES (0), (1)) AS known(class)
    GROUP BY tool, class
    HAVING support + guesses > 0
)
SELECT tool, entry, p AS "precision", r AS recall, f AS f1_score, support, accuracy FROM classes
UNION ALL
SELECT tool, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY tool
UNION ALL
SELECT tool, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY tool

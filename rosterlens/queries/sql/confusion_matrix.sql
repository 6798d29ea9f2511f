SELECT tool, actual, cells.predicted,
       count(*) FILTER (attrition = actual AND scores.predicted = cells.predicted) AS cases
FROM {{_scores}} AS scores, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(actual, predicted)
GROUP BY tool, actual, cells.predicted

-- The predictions that can be judged.
SELECT *, (probability > 0.5)::INT AS predicted
FROM score_log
WHERE isfinite(probability) AND attrition IN (0, 1)

-- The Mann-Whitney statistic, from the mid-ranks of the leavers.
WITH ranked AS (
    SELECT tool, attrition,
           rank() OVER (PARTITION BY tool ORDER BY probability)
               + (count(*) OVER (PARTITION BY tool, probability) - 1) / 2 AS mid_rank
    FROM {{_scores}}
)
SELECT tool, sum(attrition)::BIGINT AS leavers, sum(1 - attrition)::BIGINT AS stayers,
       round_even(10000 * (sum(mid_rank * attrition) - leavers * (leavers + 1) / 2)
                  / nullif(leavers * stayers, 0), 0) / 10000 AS roc_auc
FROM ranked
GROUP BY tool

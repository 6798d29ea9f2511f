WITH rates AS (
    SELECT dimension AS group_column, group_value, sum(attrition) AS leavers, count(*) AS headcount,
           min(avg(attrition)) OVER (PARTITION BY dimension) AS lowest,
           max(avg(attrition)) OVER (PARTITION BY dimension) AS highest
    FROM {{_case_groups}}
    WHERE attrition IS NOT NULL AND dimension <> 'tenure_band'
    GROUP BY dimension, group_value
)
SELECT group_column, group_value,
       round_even(10000 * leavers / headcount, 0) / 10000 AS rate,
       round_even(round(1000 * highest / nullif(lowest, 0), 8), 0) / 1000 AS bias_ratio,
       round_even(round(1000 * lowest / nullif(highest, 0), 8), 0) / 1000 AS impact_ratio,
       (round(lowest / nullif(highest, 0), 12) < 0.8) IS TRUE AS potential_adverse_impact
FROM rates

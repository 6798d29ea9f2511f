WITH counts AS (
    SELECT dimension, group_value, count(attrition) AS headcount,
           count(*) FILTER (attrition = 1) AS attritions
    FROM (
        SELECT dimension, group_value, attrition FROM {{_case_groups}}
        UNION ALL
        SELECT 'tenure_band', unnest(['0-1', '1-3', '3-5', '5-10', '10+']), NULL
    )
    GROUP BY ALL
)
SELECT *,
       round_even(10000 * attritions / nullif(headcount, 0), 0) / 10000 AS attrition_rate,
       row_number() OVER (
           PARTITION BY dimension
           ORDER BY attritions / nullif(headcount, 0) DESC NULLS LAST, group_value
       )::INT AS rate_rank
FROM counts

WITH flags AS (
    UNPIVOT (FROM {{attrition_risk_score}} JOIN {{_spells}} USING (employee_id))
    ON long_promotion_gap, manager_changed, low_pay, low_satisfaction, low_rating,
       declining_rating, volatile_rating
    INTO NAME factor VALUE applies
), counts AS (
    SELECT factor,
           count(*) FILTER (applies = 1 AND attrition = 1) AS attritions_with,
           count(*) FILTER (applies = 1) AS headcount_with,
           count(*) FILTER (applies = 0 AND attrition = 1) AS attritions_without,
           count(*) FILTER (applies = 0) AS headcount_without,
           avg(attrition) FILTER (applies = 1) AS rate_with,
           avg(attrition) FILTER (applies = 0) AS rate_without,
           var_pop(attrition) AS variance
    FROM flags
    GROUP BY factor
)
SELECT * EXCLUDE (rate_with, rate_without, variance),
       rate_with / nullif(rate_without, 0) AS lift,
       if(rate_with = rate_without, 0,
          (rate_with - rate_without)
              / sqrt(variance / headcount_with + variance / headcount_without)
       ) AS z_stat
FROM counts

-- Adds the fourteen attrition features and their benchmarks to the relation `profiles`.
WITH compared AS (
    SELECT *,
           [performance_rating_1, performance_rating_2, performance_rating_3] AS ratings,
           performance_rating_3 * satisfaction_score / nullif(tenure_months, 0) AS workload,
           CASE WHEN department IS NOT NULL
                THEN avg(salary) OVER (PARTITION BY department) END AS department_mean,
           CASE WHEN department IS NOT NULL
                THEN avg(satisfaction_score) OVER (PARTITION BY department) END AS department_mood,
           CASE WHEN job_level IS NOT NULL
                THEN avg(salary) OVER (PARTITION BY job_level) END AS level_mean,
           CASE WHEN department IS NOT NULL AND job_level IS NOT NULL
                THEN median(salary) OVER (PARTITION BY department, job_level) END AS peer_median
    FROM profiles
), measured AS (
    SELECT *,
           performance_rating_3 AS recent_rating,
           coalesce(performance_rating_3 - performance_rating_1, 0) AS rating_trend,
           list_avg(ratings) AS avg_rating,
           coalesce(list_stddev_samp(ratings), 0) AS rating_volatility,
           coalesce(months_since_last_promotion,
                    median(months_since_last_promotion) OVER ()) AS promotion_gap_months,
           coalesce(trunc(num_manager_changes_2yr), 0)::BIGINT AS manager_changes_2yr,
           coalesce(salary / nullif(department_mean, 0), 1) AS salary_vs_dept_avg,
           coalesce(salary / nullif(level_mean, 0), 1) AS salary_vs_level_avg,
           coalesce(salary / nullif(peer_median, 0), 1) AS salary_equity_ratio,
           coalesce(satisfaction_score - department_mood, 0) AS satisfaction_gap,
           coalesce(workload, median(workload) OVER ()) AS workload_score
    FROM compared
), flagged AS (
    SELECT *,
           ((promotion_gap_months > 24) IS TRUE)::INT AS promotion_gap_flag,
           (manager_changes_2yr > 0)::INT AS manager_change_flag,
           (salary_vs_dept_avg < 1)::INT AS low_pay,
           (satisfaction_gap < 0)::INT AS low_satisfaction,
           ((recent_rating < 3) IS TRUE)::INT AS low_rating,
           (rating_trend < 0)::INT AS declining_rating,
           (rating_volatility > 0.5)::INT AS volatile_rating
    FROM measured
)
SELECT *,
       (25 * promotion_gap_flag
        + 15 * (manager_change_flag + low_pay + low_satisfaction + low_rating)
        + 10 * declining_rating + 5 * volatile_rating)::DOUBLE AS attrition_risk_score
FROM flagged

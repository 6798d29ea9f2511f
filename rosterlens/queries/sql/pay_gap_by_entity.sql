SELECT entity_id,
       count(salary) FILTER (gender = 'Male') AS count_male,
       count(salary) FILTER (gender = 'Female') AS count_female,
       avg(salary) FILTER (gender = 'Male') AS mean_male,
       avg(salary) FILTER (gender = 'Female') AS mean_female,
       median(salary) FILTER (gender = 'Male') AS median_male,
       median(salary) FILTER (gender = 'Female') AS median_female,
       100 * (mean_male - mean_female) / nullif(mean_male, 0) AS mean_gap_percent,
       100 * (median_male - median_female) / nullif(median_male, 0) AS median_gap_percent
FROM {{_pay}}
WHERE entity_id IS NOT NULL
GROUP BY entity_id

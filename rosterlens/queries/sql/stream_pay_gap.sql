SELECT job_level, count_male, count_female, mean_male, mean_female, gap_vs_male_percent
FROM {{pay_gap_by_level}}
WHERE count_male + count_female > 0

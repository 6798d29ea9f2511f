SELECT gender,
       round_even(10000 * count(*) FILTER (promoted) / count(*), 0) / 100 AS promotion_rate,
       count(*) FILTER (promoted) AS promoted_count,
       count(*) AS total_count
FROM pay_records
WHERE gender IS NOT NULL AND promoted IS NOT NULL
GROUP BY gender

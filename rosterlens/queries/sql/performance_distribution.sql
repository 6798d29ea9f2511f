SELECT avg(rating) AS mean_rating, median(rating) AS median_rating,
       stddev_samp(rating) AS std_rating,
       count(*) FILTER (rating < 2) AS below_2,
       count(*) FILTER (floor(rating) = 2) AS from_2_to_3,
       count(*) FILTER (floor(rating) = 3) AS from_3_to_4,
       count(*) FILTER (rating >= 4) AS from_4
FROM (SELECT last_performance_rating AS rating FROM {{_cases}})

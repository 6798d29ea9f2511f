WITH spans AS (
    SELECT * EXCLUDE (tenure_years),
           floor((coalesce(CASE WHEN is_active IS NOT TRUE THEN epoch(term_date) END,
                           epoch(DATE '2025-01-01')) - epoch(hire_date)) / 86400) AS days,
           round(days / 365.25, 2) AS tenure_years,
           floor((epoch(DATE '2025-01-01') - epoch(last_promotion_date)) / 86400) AS waited,
           count(salary) OVER () AS salaries,
           rank() OVER (ORDER BY salary NULLS LAST) - 1 AS lower_salaries
    FROM {{clean_employees}}
)
SELECT * EXCLUDE (days, waited, salaries, lower_salaries),
       floor(days * 25 / 761)::INT AS tenure_months,
       floor(waited * 25 / 761)::INT AS months_since_promotion,
       CASE WHEN tenure_years >= 0 THEN ['0-1', '1-3', '3-5', '5-10', '10+'][
           1 + len([edge FOR edge IN [1, 3, 5, 10] IF edge < tenure_years])
       ] END AS tenure_band,
       CASE WHEN salary IS NOT NULL THEN ['P0-20', 'P20-40', 'P40-60', 'P60-80', 'P80-100'][
           1 + len([fifth FOR fifth IN [1, 2, 3, 4] IF fifth * (salaries - 1) < 5 * lower_salaries])
       ] END AS salary_band,
       round_even(list_avg([rating_1, rating_2, rating_3]), 2) AS avg_rating,
       rating_3 - rating_1 AS rating_trend,
       round_even(list_stddev_samp([rating_1, rating_2, rating_3]), 2) AS rating_volatility
FROM spans

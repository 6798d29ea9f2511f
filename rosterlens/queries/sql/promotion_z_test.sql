WITH outcomes AS (
    SELECT 'promoted' AS basis, gender, promoted FROM pay_records
    UNION ALL
    SELECT 'within_2_years', gender, (years_since_promotion <= 2) IS TRUE FROM {{_pay}}
    UNION ALL
    SELECT unnest(['promoted', 'within_2_years']), NULL, NULL
), counts AS (
    SELECT basis,
           count(*) FILTER (gender = 'Male' AND promoted) AS male_promoted,
           count(promoted) FILTER (gender = 'Male') AS male_total,
           count(*) FILTER (gender = 'Female' AND promoted) AS female_promoted,
           count(promoted) FILTER (gender = 'Female') AS female_total
    FROM outcomes
    GROUP BY basis
), statistics AS (
    SELECT *, (male_promoted + female_promoted) / nullif(male_total + female_total, 0) AS pooled,
           CASE WHEN male_total = 0 OR female_total = 0 THEN NULL
                WHEN pooled IN (0, 1) THEN 0
                ELSE (male_promoted / male_total - female_promoted / female_total)
                     / sqrt(pooled * (1 - pooled) * (1 / male_total + 1 / female_total)) END AS z,
           z * z AS chi2, 1 AS dof
    FROM counts
)
SELECT basis, male_promoted, male_total, female_promoted, female_total,
       round(z, 4) AS z_stat, round(p, 4) AS p_value
FROM {{_chi_square_tail}}

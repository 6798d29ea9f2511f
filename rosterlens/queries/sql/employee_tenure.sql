WITH spans AS (
    SELECT employee_id, epoch_us(last_promotion_date) AS promoted,
           epoch_us(DATE '2025-01-01') AS today,
           coalesce(CASE WHEN is_active IS NOT TRUE THEN epoch_us(term_date) END, today) AS ended,
           floor((ended - epoch_us(hire_date)) / 86400e6) AS days
    FROM employees
)
SELECT employee_id,
       round(days / 365.25, 2) AS tenure_years,
       floor(days * 25 / 761)::INT AS tenure_months,
       CASE WHEN tenure_years < 0 THEN NULL
            WHEN tenure_years <= 1 THEN '0-1'
            WHEN tenure_years <= 3 THEN '1-3'
            WHEN tenure_years <= 5 THEN '3-5'
            WHEN tenure_years <= 10 THEN '5-10'
            WHEN tenure_years > 10 THEN '10+' END AS tenure_band,
       floor(floor((today - promoted) / 86400e6) * 25 / 761)::INT AS months_since_promotion,
       floor(floor((ended - promoted) / 86400e6) * 25 / 761)::INT AS months_since_promotion_at_end
FROM spans

-- Payroll records with non-finite numbers as null.
SELECT * REPLACE (
    CASE WHEN isfinite(salary) THEN salary END AS salary,
    CASE WHEN isfinite(years_since_promotion) THEN years_since_promotion END
        AS years_since_promotion
)
FROM pay_records

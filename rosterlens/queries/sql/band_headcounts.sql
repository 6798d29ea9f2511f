WITH bands AS (
    SELECT 'tenure' AS band_kind, unnest(['0-1', '1-3', '3-5', '5-10', '10+']) AS band,
           unnest([1, 2, 3, 4, 5]) AS band_order
    UNION ALL
    SELECT 'salary', unnest(['P0-20', 'P20-40', 'P40-60', 'P60-80', 'P80-100']),
           unnest([1, 2, 3, 4, 5])
), assigned AS (
    SELECT employee_id, tenure_band AS band FROM {{employee_tenure}}
    UNION ALL
    SELECT employee_id, salary_band FROM {{salary_bands}}
)
SELECT band_kind, band, band_order, count(employee_id) AS headcount
FROM bands LEFT JOIN assigned USING (band)
GROUP BY ALL

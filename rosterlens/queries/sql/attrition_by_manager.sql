WITH charged AS (
    SELECT manager_id, attrition
    FROM {{_spells}} JOIN manager_history USING (employee_id)
    WHERE manager_id IS NOT NULL AND change_date <= ended_at
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY change_date DESC, recorded_at DESC, manager_id DESC
    ) = 1
)
SELECT manager_id, count(*) AS headcount, sum(attrition)::BIGINT AS attritions,
       round_even(10000 * attritions / headcount, 0) / 10000 AS attrition_rate,
       (SELECT count(DISTINCT employee_id) FROM manager_history AS history
        WHERE history.manager_id = charged.manager_id) AS ever_assigned
FROM charged
GROUP BY manager_id

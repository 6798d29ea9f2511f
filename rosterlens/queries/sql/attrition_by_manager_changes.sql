WITH changes AS (
    SELECT attrition, greatest(count(DISTINCT manager_id) - 1, 0) AS manager_changes
    FROM {{_spells}} AS spells
    LEFT JOIN manager_history AS history
      ON history.employee_id = spells.employee_id
     AND epoch_us(ended_at) - epoch_us(change_date) BETWEEN 0 AND 730 * 86400e6
    GROUP BY spells.employee_id, attrition
)
SELECT manager_changes, count(*) AS headcount, sum(attrition)::BIGINT AS attritions,
       round_even(10000 * attritions / headcount, 0) / 10000 AS attrition_rate
FROM changes
GROUP BY manager_changes

WITH spells AS (
    SELECT level, has_left, sound,
           floor((epoch_us(ended_at) - epoch_us(hire_date)) / 86400e6) AS days,
           if(sound, floor(days * 25 / 761)::INT, NULL) AS served
    FROM {{_service}}
), points AS (
    SELECT DISTINCT level, served AS tenure_months
    FROM spells
    QUALIFY sound OR NOT bool_or(sound) OVER (PARTITION BY level)
), steps AS (
    SELECT level, tenure_months,
           count(*) FILTER (served >= tenure_months) AS at_risk,
           count(*) FILTER (served = tenure_months AND has_left) AS attritions,
           count(*) FILTER (NOT sound) AS spells_left_out
    FROM points JOIN spells USING (level)
    GROUP BY level, tenure_months
)
SELECT level, tenure_months, at_risk, attritions,
       product(1 - attritions / nullif(at_risk, 0)) OVER (PARTITION BY level ORDER BY tenure_months)
           AS retained,
       spells_left_out
FROM steps

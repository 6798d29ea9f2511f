-- Attrition cases with non-finite numbers and unknown labels as null, and with a tenure band.
SELECT *,
       CASE WHEN years_at_company < 0 THEN NULL
            WHEN years_at_company <= 1 THEN '0-1'
            WHEN years_at_company <= 3 THEN '1-3'
            WHEN years_at_company <= 5 THEN '3-5'
            WHEN years_at_company <= 10 THEN '5-10'
            WHEN years_at_company > 10 THEN '10+' END AS tenure_band
FROM (
    SELECT employee_id, department, level, gender,
           CASE WHEN attrition IN (0, 1) THEN attrition END AS attrition,
           if(isfinite(COLUMNS(* EXCLUDE (employee_id, department, level, gender, attrition))),
              COLUMNS(* EXCLUDE (employee_id, department, level, gender, attrition)), NULL)
    FROM attrition_cases
)

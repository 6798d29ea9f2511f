-- Talent profiles with non-finite numbers as null.
SELECT employee_id, department, job_level,
       CASE WHEN isfinite(COLUMNS(* EXCLUDE (employee_id, department, job_level)))
            THEN COLUMNS(* EXCLUDE (employee_id, department, job_level)) END
FROM talent_profiles

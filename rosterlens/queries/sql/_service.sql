-- Spells of service as seen on the report date, and whether their dates are sound.
SELECT department, level, hire_date,
       (NOT is_active AND term_date <= TIMESTAMPTZ '2025-01-01 00:00:00+00') AS has_left,
       if(has_left, term_date, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS ended_at,
       ((is_active OR (NOT is_active AND term_date IS NOT NULL)) AND hire_date <= ended_at) IS TRUE
           AS sound
FROM employees

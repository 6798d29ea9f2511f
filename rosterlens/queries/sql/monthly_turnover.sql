WITH spells AS (
    SELECT department, sound,
           if(sound, date_trunc('month', make_timestamp(epoch_us(hire_date)))::DATE, NULL)
               AS hired_in,
           if(sound AND has_left, date_trunc('month', make_timestamp(epoch_us(ended_at)))::DATE, NULL)
               AS left_in
    FROM {{_service}}
), calendars AS (
    SELECT department,
           generate_series(
               min(hired_in), greatest(max(hired_in), max(left_in), DATE '2024-12-01'),
               INTERVAL 1 MONTH
           ) AS calendar
    FROM spells
    GROUP BY department
), months AS (
    SELECT department, unnest(coalesce(calendar, [NULL]))::DATE AS month_start FROM calendars
)
SELECT department, month_start,
       count(*) FILTER (hired_in = month_start) AS hires,
       count(*) FILTER (left_in = month_start) AS leavers,
       count(*) FILTER (hired_in <= month_start AND (left_in <= month_start) IS NOT TRUE)
           AS headcount,
       2 * leavers / nullif(headcount + (headcount - hires + leavers), 0) AS turnover_rate,
       count(*) FILTER (NOT sound) AS spells_left_out
FROM months JOIN spells USING (department)
GROUP BY department, month_start

SELECT employee_id,
       nullif(COLUMNS('level|department|gender|hire|is_active|term|salary|rating|promotion'), ''),
       manager_id,
       nullif(COLUMNS('manager_changes|satisfaction_score|last_survey_date|notes'), ''),
       exported_at
FROM employee_export

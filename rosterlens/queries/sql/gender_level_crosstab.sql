SELECT gender,
       count(*) FILTER (level = 'Junior') AS junior,
       count(*) FILTER (level = 'Mid') AS mid,
       count(*) FILTER (level = 'Senior') AS senior,
       count(*) FILTER (level = 'Lead') AS lead,
       count(*) FILTER (level = 'Manager') AS manager,
       count(*) FILTER (level = 'Director') AS director,
       count(*) FILTER (level = 'VP') AS vp,
       count(*) - (junior + mid + senior + lead + manager + director + vp) AS other,
       count(*) AS total
FROM attrition_cases
WHERE gender IS NOT NULL AND level IS NOT NULL
GROUP BY gender

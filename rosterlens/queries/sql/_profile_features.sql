WITH profiles AS {{_profiles}}
SELECT * FROM {{_features}}

-- One row for each attrition case and each dimension in which it has a value.
UNPIVOT (SELECT department, level, gender, tenure_band, attrition FROM {{_cases}})
ON department, level, gender, tenure_band INTO NAME dimension VALUE group_value

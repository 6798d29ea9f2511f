SELECT DISTINCT * FROM {{parse_export_fields}}

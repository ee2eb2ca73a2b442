SELECT CAST(NULL AS VARCHAR) AS mart_name, CAST(NULL AS VARCHAR) AS column_name WHERE false

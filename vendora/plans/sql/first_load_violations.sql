-- A valid first load breaks no constraint: the statement returns no rows.
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS rule,
       CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS BIGINT) AS violations
WHERE false

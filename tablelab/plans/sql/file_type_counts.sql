WITH t AS (SELECT CASE WHEN file_path LIKE '%.csv' THEN 'csv'
                       WHEN file_path LIKE '%.xlsx' OR file_path LIKE '%.xls' THEN 'excel'
                       WHEN file_path LIKE '%.txt' THEN 'text' END AS file_type FROM dataset_registry)
SELECT k.file_type, count(t.file_type) AS n
FROM (VALUES ('csv'), ('excel'), ('text')) k(file_type) LEFT JOIN t USING (file_type) GROUP BY k.file_type

-- uses: source_cells
SELECT
    table_name,
    column_name,
    CASE sql_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(sql_type) END
        AS data_type,
    count(*) FILTER (is_row) AS n_rows,
    count(*) FILTER (is_row AND value IS NULL) AS n_null,
    count(DISTINCT value) AS n_distinct,
    max(if(sql_type = 'VARCHAR', length(value), NULL))::INTEGER AS max_length,
    min(if(sql_type = 'VARCHAR', NULL, value)::DOUBLE) AS min_value,
    max(if(sql_type = 'VARCHAR', NULL, value)::DOUBLE) AS max_value
FROM source_cells
GROUP BY table_name, column_name, sql_type

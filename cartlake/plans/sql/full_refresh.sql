-- uses: check_source_tables, transform_silver, validate_gold_tables
SELECT 'bronze' AS layer, table_name, n_rows FROM check_source_tables
UNION ALL
SELECT 'silver', table_name, n FROM transform_silver WHERE metric = 'rows'
UNION ALL
SELECT 'gold', table_name, n_rows FROM validate_gold_tables

-- uses: quality_column_profile
SELECT
    table_name,
    n_rows AS rows_read,
    n_rows AS rows_written,
    count(*)::INTEGER AS n_columns,
    sum(n_null)::BIGINT AS n_null_cells
FROM quality_column_profile
GROUP BY table_name, n_rows

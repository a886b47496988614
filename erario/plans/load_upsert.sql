-- uses: load_overwrite
SELECT * EXCLUDE (load_id) FROM balance_lines ANTI JOIN load_overwrite USING (surrogate_key)
UNION ALL
SELECT * EXCLUDE (batch_id) FROM load_overwrite

-- uses: statement_names
SELECT job_prefix || unnest(['single', 'bulk']) AS job_name FROM statement_names

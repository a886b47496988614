WITH texts AS (
    SELECT entry_id, job_name, unnest(string_split(logs, chr(10))) AS line,
        generate_subscripts(string_split(logs, chr(10)), 1) AS position
    FROM ledger_entries
), parsed AS (
    SELECT *, epoch_ms(try_strptime(line[:23], '%Y-%m-%d %H:%M:%S,%g')) AS instant,
        try_cast(regexp_extract(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [^ ]+ - [^ ]+ - (\d{3}) \| ', 1) AS INT) AS step
    FROM texts
), paired AS (
    SELECT job_name, step, coalesce(lead(instant) OVER entry - instant, 0) AS ms, lead(step) OVER entry AS next_step
    FROM parsed
    WHERE instant IS NOT NULL AND step IS NOT NULL
    WINDOW entry AS (PARTITION BY entry_id ORDER BY position)
)
SELECT job_name, step, count(*) AS lines, sum(ms)::BIGINT AS total_ms, max(ms) AS max_ms,
    count(*) FILTER (next_step = 500) AS failures_after
FROM paired
GROUP BY ALL

SELECT max(logged_at) AS ledger_end, epoch_us(ledger_end) - 6 * 3600 * 1000000::BIGINT AS abandoned_before_us
FROM ledger_entries

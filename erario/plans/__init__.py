"""End-to-end jobs that load warehouse tables from a file store or from submitted batches."""

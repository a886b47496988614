"""Models trained on the financial statements. All are deterministic: reruns produce identical results."""

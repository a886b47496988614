"""Reports on loaded statements, sheet labels and load jobs."""

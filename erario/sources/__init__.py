"""Data sources: input tables, file stores, workbooks and upload notifications."""

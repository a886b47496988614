"""Data quality checks for records that the loads skip, drop or cannot reconcile."""

"""Read-only reports on the stored tables, for operations, finance and marketing."""

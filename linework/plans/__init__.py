"""End-to-end plans: file-to-file jobs and table-level queries."""

"""Column expressions and small numerical helpers. Nothing here reads data or starts a job."""

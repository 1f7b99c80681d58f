"""Data quality checks for raw deliveries before import and for the common tables after import."""

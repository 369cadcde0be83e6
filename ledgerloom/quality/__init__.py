"""Data quality tests and audits. Each check retains its failing rows."""

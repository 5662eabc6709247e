"""Data-quality checks and integrity reports; each returns its findings as a DataFrame."""

"""Data quality checks for inputs and results, and diagnostic reports for exports."""

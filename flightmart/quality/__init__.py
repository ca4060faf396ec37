"""Data quality checks that run before, during and after a load."""

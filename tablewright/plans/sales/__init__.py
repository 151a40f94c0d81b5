"""Sales reports and the monthly summary table that serves the main report."""

"""State and health of job runs, daily refreshes and their metrics."""

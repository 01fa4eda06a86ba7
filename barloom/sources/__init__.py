"""Read raw files and Parquet datasets, and write warehouse tables."""

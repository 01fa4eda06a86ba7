"""Jobs that validate their input, write warehouse tables and are safe to rerun after a failure."""

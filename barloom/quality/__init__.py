"""Configurable data-quality checks, quarantine handling and invariants for stored records."""

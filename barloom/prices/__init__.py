"""Price series: closes, as-of lookups, coverage, versions, anomalies and corporate actions."""

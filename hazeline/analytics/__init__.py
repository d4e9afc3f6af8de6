"""Read-only queries over the medallion layers: monitoring views, audits and diagnostics."""

"""Home-sensor state log: validation, daily runtime and hourly temperature
rollups into their backups, rebuilds, audits and approximate summaries."""

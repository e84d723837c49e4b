"""Structured Streaming versions of the incremental jobs: the sensor rollups
and reading validation over an arriving state log, and price ingest over an
arriving bar feed. Every sink commits each micro-batch exactly once, so a
query restarted from its checkpoint neither repeats nor loses output."""

"""hearth: Spark jobs for home-sensor backups, market-data catch-up, attribute
snapshots, database catalog search and place profiling.

Every job is a plain ``DataFrame -> DataFrame`` function over explicitly typed
tables; sources and sinks are the only places that touch storage.
"""

__version__ = "0.1.0"

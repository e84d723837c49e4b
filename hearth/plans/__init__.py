"""End-to-end jobs, one subpackage per domain. Each job has a DataFrame-level
function (typed inputs in, rows out) and a ``*_from_tables(spark, root)``
entry that scans the landed tables below ``root`` and applies the job's
standard parameters."""

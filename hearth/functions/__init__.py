"""Column expressions shared by the jobs. Every function returns a ``Column``
built from Spark's own functions, so it stays inside whole-stage codegen."""

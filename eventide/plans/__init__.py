"""The named jobs.  Each is a function ``(spark, folder)`` that reads the
tables it needs from ``folder`` and returns its result as a DataFrame."""

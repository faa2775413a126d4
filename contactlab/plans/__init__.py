"""Named queries and end-to-end jobs.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables under ``data_dir`` and returns its result lazily where it can.  Jobs
that must decide something from the data first (a sampling fraction, a
model) run the small aggregates that decide it and return the rest lazily.
"""

"""Built-in jobs, organized by topic. Each is a function taking a SparkSession and a data directory.

A job reads the tables defined in `sources.datasets` from that directory and returns a DataFrame.
Any tables it writes go to a new database on the cluster's shared storage and are retained so that
the result can read from them.

`<job>.sql`, next to a topic's `jobs.py`, is an independent DuckDB reference query that the tests
compare with the job's result. The Spark SQL scripts that jobs run are in `scripts` directories.
"""

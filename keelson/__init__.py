"""keelson: keep analytics tables in step with an ERP system, on Spark.

The library reads landed ERP record exports (one JSON object per row) and
event feeds, normalises them into typed rows, merges them into keyed
current-state tables and resolves event streams against those tables.
Every operator is a DataFrame-to-DataFrame function; sources, sinks and jobs
are thin layers around them.
"""

__version__ = "0.1.0"

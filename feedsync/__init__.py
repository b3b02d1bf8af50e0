"""feedsync: incremental, checksum-aware synchronisation of a monthly file feed on Spark.

A file is a row, state is a table, skip logic is a join, and transfers and hashing
run on executors.  Planning functions map DataFrames to DataFrames with built-in
expressions only; effect functions (``feedsync.plans``) take a plan, do I/O on
executors and return what they stored.
"""

__version__ = "0.1.0"

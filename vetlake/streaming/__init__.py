"""Structured Streaming jobs that keep warehouse tables up to date.

Records can arrive weeks late and must not be dropped, which rules out a watermark. Micro-batch merges are idempotent
and order-independent, so reprocessing a batch after a restart is safe. Each batch scans only the relevant date
partitions. Where a key does not determine its partition date, Spark's state store tracks the dates for each key. It is
backed by RocksDB, since that state grows with the number of keys.

Every job takes ``poll_seconds``, the trigger interval. With ``None``, the job processes all available input and
stops. While a job runs, it must be the only writer to its tables.
"""

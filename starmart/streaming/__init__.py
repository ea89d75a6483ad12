"""Structured Streaming jobs that ingest Parquet files from an inbox directory into the warehouse.

Records may arrive arbitrarily late, so state store entries could never be evicted. State is kept in
the warehouse tables instead, and each micro-batch reads only the partitions it affects.
"""

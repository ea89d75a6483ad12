"""Incremental batch updates to stored tables, without full reloads.

Every operation is atomic and idempotent, and rewrites only the affected partitions.
"""

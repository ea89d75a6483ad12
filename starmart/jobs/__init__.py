"""Batch jobs that load the warehouse.

Each takes a session, the ``source`` to read and the ``warehouse`` to write, and returns what it
stored or a summary of it. Without a warehouse a job is a dry run into a throwaway one.
"""

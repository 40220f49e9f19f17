"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each call processes the files that arrived since the previous call and then returns, so the schedule determines data
freshness. Late data is never dropped, so there are no watermarks and state is kept indefinitely, on disk in RocksDB.
"""

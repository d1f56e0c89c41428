"""Streaming feeds that incrementally update tables as new event log or notice queue files arrive.

Offline circulation desks can upload weeks late, with no upper bound on the delay, so any watermark would
drop late rows when evicting state. The feeds therefore use stateless Spark queries and keep their state
in Parquet tables, into which each micro-batch is merged exactly once.
"""

"""Structured Streaming versions of the load and alert jobs.

Each ``start_*`` function starts a query that keeps a warehouse table up to date and resumes from
its checkpoint on restart. Each ``stream_*`` job runs one such query over all available data in
``data_dir`` and returns the stored result. Late-arriving rows are never dropped.
"""

"""Incremental jobs on Structured Streaming.

Lateness is unbounded (a station may repeat an old report hours later, and
forecasts for an hour keep being revised), so no watermark is used: each
micro-batch recomputes the UTC dates it touches from the complete tables
and replaces those date partitions.  Results equal the batch jobs whatever
the arrival order, batch split or restarts.
"""

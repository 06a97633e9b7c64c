"""Structured Streaming jobs that update tables incrementally as rows arrive.

Rates can arrive days late and be corrected months later, so no job sets a watermark and late rows are never dropped.
State is stored in date-partitioned tables: each micro-batch is pre-aggregated and then merged into the few partitions
it touches. The final tables do not depend on arrival order, batching or restarts.
"""

"""Incremental and streaming maintenance of the snapshot tables.

All three jobs keep their state per source feed and write idempotently: a
replayed run or micro-batch overwrites its own partition, and the stored
result is a reduction (latest load wins) that gives the same table however
often or in whatever grouping rows arrive.
"""

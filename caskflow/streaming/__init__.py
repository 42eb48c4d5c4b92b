"""Structured Streaming jobs over the raw tables, and incremental summary upkeep.

Stateful results are written by ``foreachBatch`` as an append-only change log tagged
with the micro-batch id. A replayed micro-batch (after a stop or an executor loss)
appends rows identical to the ones it wrote before, so readers that keep the newest row
per key, or collapse exact repeats, see every batch exactly once. Progress and operator
state live in the query's checkpoint folder.
"""

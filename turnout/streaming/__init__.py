"""Structured Streaming jobs over the landed feed.

Each micro-batch reduces its rows to partial aggregates and appends them to a
log folder named by batch id (overwritten on a retry of the same batch, so a
restart from the checkpoint neither loses nor repeats writes).  Readers merge
the partial aggregates, so a row counts however late it arrives, and state
never holds more than one batch.
"""

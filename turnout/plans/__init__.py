"""Named jobs: each reads the stored tables under a base folder and returns its result.

Every job takes ``(spark, base)`` where ``base`` holds one Parquet dataset per
table (``rsvp_feed.parquet``, ``group_store.parquet``, ...).
"""

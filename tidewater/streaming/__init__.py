"""Structured Streaming jobs. Every stream job runs its batch logic inside
``foreachBatch``: these jobs restart their aggregates at each micro-batch, which a
cumulative streaming aggregation would not do."""

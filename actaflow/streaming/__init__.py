"""Incremental jobs: keyed upserts applied batch by batch and Structured
Streaming queries that keep results current as new input lands."""

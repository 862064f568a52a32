"""Structured Streaming jobs over landed files: cleaning, monthly inflows, NAV upserts.

Every job reads its source with ``readStream``, keeps its progress in a
checkpoint folder and writes each micro-batch idempotently under its batch
id, so a stop and restart neither loses nor repeats rows, and the result
does not depend on how rows were split into batches.
"""

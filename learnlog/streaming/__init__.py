"""Streaming and incremental versions of the learner and tag summaries.

- :mod:`learnlog.streaming.sources`: the answer logs as a validated,
  de-duplicated stream with an event-time watermark.
- :mod:`learnlog.streaming.sinks`: an idempotent per-batch changelog sink
  and its "latest value per key" reader.
- :mod:`learnlog.streaming.progress`: learner progress, tag rates and hourly
  activity maintained by Structured Streaming queries.
- :mod:`learnlog.streaming.incremental`: batch-by-batch merges into stored
  tables (learner summary upsert, prior statistics of changed learners).
"""

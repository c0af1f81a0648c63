"""Structured Streaming jobs: file-triggered scoring, request scoring, drift watch.

Every sink is written from ``foreachBatch`` into folders partitioned by the
micro-batch epoch with dynamic partition overwrite. A micro-batch that is
replayed after a failure (the checkpoint records it as started but not
committed) rewrites exactly its own folder, so results are exactly-once even
though ``foreachBatch`` itself is at-least-once.
"""

"""kiln: Spark-native data work around tabular models.

The package prepares and validates tables, builds features and leakage-free
splits, trains and evaluates MLlib models, scores batches and streams, answers
questions over prediction logs and run histories, and measures drift. Every
operator is a DataFrame-to-DataFrame function, so Catalyst plans the work and
nothing larger than a model or a summary row reaches the Spark driver.

Layout:

- ``kiln.functions``  column expressions (durations, keys, seeded hashes, bands)
- ``kiln.sources``    table readers and writers, manifests, model bundles
- ``kiln.operators``  reusable DataFrame operators grouped by topic
- ``kiln.plans``      end-to-end jobs, each a function of (spark, root)
- ``kiln.streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"

"""Data versions: row count, columns and a content hash of a table.

The hash must not depend on row order or file layout but must change when
any row changes. Each row gets two independent 64-bit hashes (every column
paired with its null flag, so a null in one column cannot be confused with
a null in another); their sums over all rows, exact as decimals, together
with the row count are digested with SHA-256. Sums are associative, so the
work is one aggregate with partial sums per task.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _row_hash(df: DataFrame, salt: str):
    parts = [F.lit(salt)]
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts).cast("decimal(38,0)")


def manifest(df: DataFrame, label_col: str | None = None, label: str | None = None) -> DataFrame:
    """One row: optional label, rows, cols, column names and content hash."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum(_row_hash(df, "a")), F.lit(0)).alias("_h1"),
                 F.coalesce(F.sum(_row_hash(df, "b")), F.lit(0)).alias("_h2"))
    digest = F.sha2(F.concat_ws(":", F.col("rows").cast("string"), F.col("_h1").cast("string"),
                                F.col("_h2").cast("string")), 256)
    cols = [F.col("rows"), F.lit(len(df.columns)).alias("cols"),
            F.array(*[F.lit(c) for c in df.columns]).alias("columns"), digest.alias("content_hash")]
    if label_col:
        cols.insert(0, F.lit(label).alias(label_col))
    return agg.select(*cols)


def write_manifest(manifest_df: DataFrame, path: str) -> dict:
    """Store the manifest as JSON beside a table and return it as a dict."""
    manifest_df.coalesce(1).write.mode("overwrite").json(path)
    row = manifest_df.sparkSession.read.schema(manifest_df.schema).json(path).first()
    return json.loads(json.dumps(row.asDict(recursive=True), default=str)) if row else {}

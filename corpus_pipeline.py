"""From raw documents to training tokens, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``. What it returns is
written as Parquet and read back as the next stage's ``docs``, so a lost
executor or a failed stage costs no earlier work.

All stages take nulls in any column, repeated rows, an empty table and further
columns, which they pass on. Texts without words don't pass the quality rules.
Given such rows, near-copy removal and redaction keep them, the mix takes
nothing from them, and they encode to no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import byte_bpe, mixing, near_copies, personal_data, quality
from kiln.llm.storage import stored
from kiln.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    text = personal_data.redact_column(F.col("text"), personal_data.fit_span_model(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut each source's documents until the sources have their target weights."""
    return mixing.build_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, packed as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode_documents(docs, byte_bpe.read_ranks(byte_bpe.rank_file()))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

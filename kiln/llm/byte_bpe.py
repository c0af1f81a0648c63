"""Byte-level BPE: texts to token ids and back, over a local rank file.

The token ids of a text are kept as packed little-endian unsigned 32-bit
integers, the layout in which training shards are stored: four bytes a token
instead of an array, and hashes and lengths come from built-in functions.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

#: Split pattern of the rank files this library is used with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Characters that ``\s`` of the split pattern matches (Unicode White_Space).
SPACE = "\t-\r \x85\xa0" + "".join(map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
CHUNK = 1 << 16
LONG_SPACE = re.compile(f"[{SPACE}]{{{CHUNK // 2},}}")
WORD_END = re.compile(f"[^{SPACE}](?=[{SPACE}])")


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def safe_pieces(text: str, chunk: int = CHUNK, long_space: re.Pattern = LONG_SPACE) -> Iterator[tuple[str, bool]]:
    """Cut a long text where the split pattern starts a new match anyway.

    No match of the pattern holds a white-space character after another
    character, so a cut between the two changes no token. A very long run of
    white space is one match, less its last character if text follows; it comes
    out alone and flagged, because the pattern engine overflows on it.
    """
    start = 0
    for run in [*long_space.finditer(text), None] if len(text) > chunk else [None]:
        stop = run.start() if run else len(text)
        while stop - start > chunk and (cut := WORD_END.search(text, start + chunk, stop)):
            yield text[start:cut.end()], False
            start = cut.end()
        if start < stop:
            yield text[start:stop], False
        if run:
            start = run.end() if run.end() == len(text) else run.end() - 1
            yield text[run.start():start], True


def encode(text: str, encoding: tiktoken.Encoding) -> bytes:
    ids = [encoding._encode_single_piece(piece) if alone else encoding.encode_ordinary(piece)
           for piece, alone in safe_pieces(text)]
    return b"".join(np.asarray(x, "<u4").tobytes() for x in ids)


def encode_column(text: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """Packed token ids of a text column; null and empty texts have none."""
    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks, pattern)
        for texts in batches:
            yield pd.Series([encode(t or "", encoding) for t in texts], dtype=object)
    return pack(text)


def decode_column(tokens: Column, ranks: bytes, pattern: str = PATTERN) -> Column:
    """The bytes behind packed token ids. They need not be valid UTF-8 where ids were cut."""
    @F.pandas_udf("binary")
    def unpack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks, pattern)
        for packed in batches:
            yield pd.Series([encoding.decode_bytes(np.frombuffer(p or b"", "<u4").tolist()) for p in packed], dtype=object)
    return unpack(tokens)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes (under 1 MB), read once where the job starts and sent along with its tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, the packed ``tokens`` of the whole text and ``n_tokens``, one row per input row."""
    coded = docs.select("doc_id", encode_column(F.col("text"), ranks).alias("tokens"))
    return coded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


def token_round_trip(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = read_ranks(rank_file(tokenizer_folder))
    coded = encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2(decode_column(F.col("tokens"), ranks), 256).alias("decoded_sha256"))

"""Near-duplicate documents by one-permutation MinHash.

A text is the set of its word shingles. One hash function deals the set into
bins, whose smallest values are the signature; an empty bin borrows from a
filled one that a fixed random order names (optimal densification). Equal
bands of the signature put texts into a bucket. A bucket's members are compared
with its centre, not with each other, and every link is confirmed on the full
sets. Texts with equal sets are one node throughout, so exact copies cost
nothing however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.components import component_roots
from kiln.llm.storage import stored
from kiln.sources.tables import read_table

#: A pair at similarity 0.8 shares none of the bands with a chance of 6 in 100,000.
BANDS, ROWS = 32, 6
PIECE = 1 << 18
#: Further centres of a bucket whose members still lie apart, before its strays are joined by their rarest shingles.
CENTRES = 16
#: Members of a bucket that one task compares with its centres.
SLICE = 2048
#: Bits of a set's bitmap, which rules out most unlike pairs before their sets are fetched.
BITS = 1024
#: Counters that tell roughly how common a shingle is.
COUNTERS = 1 << 18

_draw = np.random.default_rng(20)
_ODD = _draw.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
_BYTE = _draw.integers(0, 2**64, 256, np.uint64)
_LENDERS = _draw.random((BANDS * ROWS, BANDS * ROWS), np.float32)
_BIN_STARTS = np.array([(i << 64) // (BANDS * ROWS) for i in range(BANDS * ROWS)], np.uint64)
_IN_WORD = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(_ODD[0])
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, x, np.uint64)]))
                 for x in (base, pow(base, -1, 2**64)))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case, from running sums over the bytes."""
    data, start, found = text.encode().lower(), 0, [np.zeros(0, np.uint64)]
    while start < len(data):
        end = start + PIECE
        while end < len(data) and _IN_WORD[data[end]]:
            end += 1
        b = np.frombuffer(data[start:end], np.uint8)
        power, inverse = _powers(1 << max(len(b) - 1, PIECE - 1).bit_length())
        edges = np.flatnonzero(np.diff(np.concatenate([[False], _IN_WORD[b], [False]])))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[b] * power[:len(b)], dtype=np.uint64)])
        found.append(_mix((sums[edges[1::2]] - sums[edges[::2]]) * inverse[edges[::2]]))
        start = end
    return np.concatenate(found)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of a shorter text, one hash of all its words."""
    words = word_hashes(text or "")
    if len(words) == 0:
        return words
    span = min(width, len(words))
    runs = sum((words[i:len(words) - span + 1 + i] * _ODD[1 + i] for i in range(span)), np.uint64(span))
    return np.unique(_mix(runs))


def bands(hashes: np.ndarray) -> np.ndarray:
    """Band keys of the densified one-permutation signature of a non-empty sorted set."""
    first = np.searchsorted(hashes, _BIN_STARTS)
    filled = np.append(first[1:], len(hashes)) > first
    lender = np.arange(len(first))
    full, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
    if len(empty):
        lender[empty] = full[_LENDERS[np.ix_(empty, full)].argmin(1)]
    values = _mix(hashes[first[lender]] + lender.astype(np.uint64)).reshape(BANDS, ROWS)
    return _mix((values * _ODD[:ROWS]).sum(1, dtype=np.uint64) + _ODD[ROWS:ROWS + BANDS]).view(np.int64)


def _node(hashes: np.ndarray) -> bytes | None:
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None


def _sign(text: Column, width: int) -> Column:
    @F.pandas_udf("node binary, n_shingles long, bands array<long>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingles(t, width) for t in texts]
            yield pd.DataFrame({"node": [_node(s) for s in sets], "n_shingles": [len(s) for s in sets],
                                "bands": [bands(s) if len(s) else None for s in sets]})
    return sign(text)


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """``BITS`` bits in 64-bit words, one set for each hash. Two bitmaps never differ in more bits than their sets in hashes."""
    bits = np.zeros(BITS, bool)
    bits[hashes % np.uint64(BITS)] = True
    return np.packbits(bits).view(np.int64)


def _full_sets(text: Column, width: int) -> Column:
    @F.pandas_udf("node binary, hashes binary, bits array<long>")
    def full(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingles(t, width) for t in texts]
            yield pd.DataFrame({"node": [_node(s) for s in sets], "hashes": [s.tobytes() for s in sets],
                                "bits": [bitmap(s) for s in sets]})
    return full(text)


def _alike(percent: int) -> Column:
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            return 100 * common >= percent * (len(a) + len(b) - common)
        return pd.Series([one(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)
    return alike("left", "right")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    side = lambda key, name: sets.select(F.col("node").alias(key), F.col("hashes").alias(name))
    both = pairs.join(side("a", "left"), "a").join(side("b", "right"), "b")
    return both.filter(_alike(percent)).select("a", "b")


def _pairs(members: DataFrame, centres: DataFrame, percent: int) -> DataFrame:
    """Members with centres of their bucket, where components differ and sizes and bitmaps allow the similarity.

    Large buckets are compared in slices of their members, each with all centres.
    """
    slices = F.ceil(F.col("size") / SLICE).cast("int")
    members = members.withColumn("slice", F.pmod(F.xxhash64("node"), slices).cast("int"))
    centres = centres.select("bucket", F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"), F.col("node").alias("centre"),
                             F.col("n").alias("centre_n"), F.col("root").alias("centre_root"), F.col("bits").alias("centre_bits"))
    near = 100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n")
    apart = sum((F.bit_count(F.get("bits", i).bitwiseXOR(F.get("centre_bits", i))) for i in map(F.lit, range(BITS // 64))), F.lit(0))
    return (members.join(centres, ["bucket", "slice"]).filter(near & (F.col("root") != F.col("centre_root")))
            .filter((100 + percent) * apart <= (100 - percent) * (F.col("n") + F.col("centre_n")))
            .select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct())


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall on each of a fixed number of counters."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for h in batch["hashes"]:
                total += np.bincount((np.frombuffer(h, np.uint64) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})
    found = sets.select("hashes").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(COUNTERS, np.int64)
    total[found["slot"]] = found["n"]
    return total


def rarest(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest shingles that a set with the asked similarity must share one of them.

    Two such sets have at least ``percent`` of either in common. All sets order
    their shingles alike, so the first common one lies within both beginnings.
    """
    n = len(hashes) - -(-percent * len(hashes) // 100) + 1
    return hashes[np.lexsort((hashes, counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)]))[:n]]


def rare_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a stray and another node that share a rare shingle, where components differ and sizes and bitmaps allow the similarity.

    ``nodes`` has ``node``, ``n``, ``root`` and ``stray``. Nothing before two
    sets' first common shingle is common, so its places in the two orders bound
    what they can have in common. Texts made from one template share its common
    shingles only, which come late, and so form no pair.
    """
    mine = stored(nodes.join(sets, "node"), "stray-sets")
    counts = _shingle_counts(mine)

    @F.pandas_udf("array<long>")
    def rare(hashes: pd.Series) -> pd.Series:
        return hashes.map(lambda h: rarest(np.frombuffer(h, np.uint64), counts, percent).view(np.int64))

    spread = stored(mine.select("node", "n", "root", "stray", F.posexplode(rare("hashes")).alias("place", "shingle")), "rare-shingles")
    spread = spread.withColumn("rest", F.col("n") - F.col("place"))
    other = spread.select("shingle", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("root").alias("other_root"), F.col("rest").alias("other_rest"))
    near = (100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n") + F.col("other_n"))
    pairs = spread.filter("stray").join(other, "shingle").filter(near & (F.col("root") != F.col("other_root")))
    pairs = pairs.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b"), (F.col("n") + F.col("other_n")).alias("both")).distinct()
    side = lambda key, name: mine.select(F.col("node").alias(key), F.col("bits").alias(name))
    apart = sum((F.bit_count(F.get("left", i).bitwiseXOR(F.get("right", i))) for i in map(F.lit, range(BITS // 64))), F.lit(0))
    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").filter((100 + percent) * apart <= (100 - percent) * F.col("both")).select("a", "b")


def link_nodes(nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Roots (``a`` to ``b``) of linked nodes. ``nodes`` has ``node``, ``n``, ``bands`` and ``row_key``, a row with that set.

    The first centre of a bucket is its smallest node. Buckets whose members
    then still lie in several components take a few further centres, in an
    order of their own. Where that leaves several components, the members
    outside the bucket's largest component are strays, and every stray is
    compared with all nodes that share one of its rarest shingles. So a bucket
    loses no link, and unlike members of a large bucket are never paired.
    """
    spread = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    first = spread.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("c"), F.max("node").alias("last")).filter("c.node != last")
    members = stored(spread.join(first.select("bucket", "c"), "bucket"), "buckets")
    wanted = nodes.join(members.select("node").distinct(), "node", "left_semi").select("row_key")
    rows = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key")).join(wanted, "row_key", "left_semi")
    sets = stored(rows.select(_full_sets(F.col("text"), width).alias("s")).select("s.*").dropDuplicates(["node"]), "shingle-sets")

    star = members.select(F.col("node"), "n", F.col("node").alias("root"), F.col("c.node").alias("centre"), F.col("c.n").alias("centre_n"))
    near = 100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n")
    pairs = star.filter(near & (F.col("node") != F.col("centre"))).select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    roots, members = component_roots(_confirm(pairs, sets, percent)), members.select("bucket", "node", "n")
    for few in (True, False):
        part = members.join(roots.select(F.col("a").alias("node"), F.col("b").alias("r")), "node", "left").select(
            "bucket", "node", "n", F.coalesce("r", "node").alias("root"))
        mixed = part.groupBy("bucket", "root").agg(F.count("*").alias("c")).groupBy("bucket").agg(
            F.sum("c").alias("size"), F.count("*").alias("components"), F.max_by("root", F.struct("c", "root")).alias("largest"))
        mixed = mixed.filter((F.col("components") > 1) & (F.col("size") > (2 if few else CENTRES))).drop("components")
        left = part.join(mixed, "bucket")
        left = stored(left.join(sets.select("node", "bits"), "node") if few else left, "mixed-buckets")
        if left.isEmpty():
            break
        if few:
            place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("node", "bucket"), "node"))
            found = _pairs(left, left.withColumn("place", place).filter(F.col("place") <= CENTRES), percent)
        else:
            found = rare_pairs(left.groupBy("node", "n", "root").agg(F.bool_or(F.col("root") != F.col("largest")).alias("stray")), sets, percent)
        more = stored(_confirm(found, sets, percent), "further-links")
        if not more.isEmpty():
            roots = component_roots(roots.union(more))
        members = left.select("bucket", "node", "n")
    return roots


def near_copy_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, one row per row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked when their sets of ``width``-word shingles share at
    least ``percent`` of their union. ``component_id`` is the smallest
    ``doc_id`` reachable over links. A text without words, or null, has no
    shingles and stays alone. Rows with a null ``doc_id`` never give the id of a
    group; repeated rows get equal results. An empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text")
    signed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), _sign(F.col("text"), width).alias("s"))
    signed = stored(signed.select("doc_id", "row_key", "s.*"), "signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.min("row_key").alias("row_key"))
    nodes = stored(nodes, "nodes")
    first = signed.join(nodes.select("node", "row_key"), ["node", "row_key"], "left_semi").select(
        "node", "row_key", F.col("n_shingles").alias("n"), "bands").dropDuplicates(["node"])
    roots = link_nodes(first, docs, width, percent)
    placed = nodes.join(roots.select(F.col("a").alias("node"), F.col("b").alias("r")), "node", "left").withColumn(
        "root", F.coalesce("r", "node"))
    ids = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    moved = placed.join(ids, "root").filter("copies > 1 or not (component_id <=> least_id)").select("node", "component_id")
    alone = F.coalesce("node", F.hex(F.xxhash64("doc_id", "row_key")).cast("binary"))
    found = signed.select("doc_id", "n_shingles", alone.alias("node")).join(moved, "node", "left")
    group = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", group.alias("component_id"), F.col("doc_id").eqNullSafe(group).alias("kept"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that represent their group, unchanged; of equal ids with equal texts, one row."""
    groups = near_copy_groups(docs, width, percent)
    kept = stored(groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_or("kept").alias("kept")), "kept-documents")
    gone = kept.filter("not kept").select(F.col("doc_id").alias("gone"))
    left = docs.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")), "left_anti")
    return left if kept.filter("n > 1").isEmpty() else left.dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, over four-word shingles."""
    return near_copy_groups(read_table(spark, root, "documents"), width=4)

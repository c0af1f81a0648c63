"""The tree of shared conversation openings, built from z-fast tries.

Conversations that begin with the same turns share the nodes of these turns.
Every task keeps a compacted trie of its conversations: a chain of turns without
a fork is one node. A node is found by the hash of one of its prefixes, the one
whose depth is divisible by the highest power of two (its handle). So a binary
search over depths finds where a conversation leaves the trie after a few
look-ups, however many turns it has. Batches of conversations are inserted that
way, the nodes are expanded to one row per turn, and rows of the same prefix
from all tasks are added up.

Sums over subtrees need no walk through the tree. The smallest conversation of
a node is also the smallest one of some node below, down to that conversation's
end. These chains, one for each distinct conversation, cover the tree, and each
adds its total to the prefixes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.storage import stored

#: A task's trie is given out, and a new one begun, when it holds so many turns.
TRIE_TURNS = 1_000_000
#: Conversation ids that lie in one range of this length are joined before they are hashed in order.
ID_RANGE = 512


def fattest(low: int, high: int) -> int:
    """The number above ``low``, up to ``high``, that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """A chain of turns below depth ``top``, on the path of one conversation, down to depth ``end``."""

    __slots__ = ("chars", "end", "ends", "keys", "least", "members", "parent", "top")

    def __init__(self, keys: list[bytes], chars: list[int], top: int, end: int, parent: Node | None) -> None:
        self.keys, self.chars, self.top, self.end, self.parent = keys, chars, top, end, parent
        self.ends, self.members, self.least = 0, 0, None


class ZFastTrie:
    """A compacted trie of key sequences. ``keys[d]`` stands for the whole prefix of depth ``d``."""

    def __init__(self) -> None:
        self.root, self.size = None, 0
        self.by_handle: dict[bytes, Node] = {}
        self.by_first: dict[bytes, Node] = {}

    def _place(self, node: Node) -> None:
        self.by_handle[node.keys[fattest(node.top, node.end)]] = node
        self.by_first[node.keys[node.top + 1]] = node

    def exit_node(self, keys: list[bytes]) -> Node:
        """The deepest node that shares a turn with the sequence, by fat binary search; the root if none does."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            at = fattest(low, high)
            found = self.by_handle.get(keys[at])
            if found is None:
                high = at - 1
            elif found.end < len(keys) and found.keys[found.end] == keys[found.end]:
                node, low = found, found.end
            else:
                return found
        # The handle of the next node may lie below the place where the sequence leaves it.
        return self.by_first.get(keys[low + 1], node) if low + 1 < len(keys) else node

    def insert(self, conversation: int, keys: list[bytes], chars: list[int]) -> None:
        if self.root is None:
            self.root = Node(keys[:1], chars[:1], -1, 0, None)
        node = self.exit_node(keys)
        low, high = max(node.top + 1, 0), min(node.end, len(keys) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.keys[middle] == keys[middle] else (low, middle - 1)
        if low < node.end:
            del self.by_handle[node.keys[fattest(node.top, node.end)]]
            upper = Node(node.keys, node.chars, node.top, low, node.parent)
            node.top, node.parent = low, upper
            self._place(upper)
            self._place(node)
            node = upper
        if low + 1 < len(keys):
            node = Node(keys, chars, low, len(keys) - 1, node)
            self._place(node)
            self.size += node.end - low
        node.ends += 1
        node.least = conversation if node.least is None else min(node.least, conversation)

    def nodes(self) -> list[Node]:
        """All nodes, with members and the smallest conversation of their subtrees."""
        found = sorted(self.by_first.values(), key=lambda n: -n.end) + [self.root]
        for node in found:
            node.members += node.ends
            if (up := node.parent) is not None:
                up.members += node.members
                up.least = node.least if up.least is None else min(up.least, node.least)
        return found


def digest_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, a 128-bit ``digest`` of role and text, and the text's ``chars``. Null counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
                                .alias("digest"), F.length(text).cast("long").alias("chars"))


def conversation_paths(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """``conv_id``, ``keys`` of all prefixes from the empty one on, and the ``chars`` of each one's last text."""
    step = F.struct("turn", "digest", "chars")
    rows = turns.select("conv_id", step.alias("step")).union(ids.select("conv_id", F.lit(None).cast("struct<turn:long,digest:binary,chars:long>")))
    steps = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))

    @F.pandas_udf("array<binary>")
    def prefix_keys(digests: pd.Series) -> pd.Series:
        def keys(turns):
            path = hashlib.blake2b(digest_size=16)
            out = [path.digest()]
            for d in turns:
                path.update(d)
                out.append(path.digest())
            return out
        return digests.map(keys)

    return steps.select("conv_id", prefix_keys(F.col("steps.digest")).alias("keys"),
                        F.concat(F.array(F.lit(0).cast("long")), F.col("steps.chars")).alias("chars"))


def _tries(paths: DataFrame) -> DataFrame:
    """Compacted nodes of every task's tries; the first key and size of a node below the root are its parent's."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def given(trie: ZFastTrie) -> pd.DataFrame:
            rows = [(max(n.top, 0), list(n.keys[max(n.top, 0):n.end + 1]), list(n.chars[max(n.top, 0):n.end + 1]), n.members, n.ends, n.least)
                    for n in (trie.nodes() if trie.root else [])]
            return pd.DataFrame(rows, columns=["top", "keys", "chars", "members", "ends", "least"])

        trie = ZFastTrie()
        for batch in batches:
            for row in batch.itertuples(index=False):
                trie.insert(row.conv_id, row.keys, row.chars)
            if trie.size > TRIE_TURNS:
                yield given(trie)
                trie = ZFastTrie()
        yield given(trie)
    return paths.mapInPandas(build, "top long, keys array<binary>, chars array<long>, members long, ends long, least long")


def _expand(tries: DataFrame) -> DataFrame:
    """One row per prefix, summed over all tries. Only the last prefix of a compacted node can end a conversation."""
    length = F.size("keys")
    place = F.explode(F.sequence(F.when(length > 1, 1).otherwise(0), length - 1)).alias("i")
    rows = tries.select("*", place).select(
        F.get("keys", F.col("i")).alias("key"), F.get("keys", F.col("i") - 1).alias("parent"), (F.col("top") + F.col("i")).alias("depth"),
        F.get("chars", F.col("i")).alias("chars"), "members", F.when(F.col("i") == length - 1, F.col("ends")).otherwise(0).alias("ends"), "least")
    return rows.groupBy("key", "parent", "depth", "chars").agg(
        F.sum("members").alias("n_convs"), F.sum("ends").alias("n_ends"), F.min("least").alias("conv_id"))


def _end_digests(paths: DataFrame) -> DataFrame:
    """``key`` and the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are first joined by ranges in many tasks. The hash then reads the ranges
    in order, a batch at a time, so a prefix may end any number of conversations.
    """
    ends = paths.select(F.element_at("keys", -1).alias("key"), "conv_id", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
    ranges = ends.groupBy("key", "range").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = sha = None
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.key != key:
                    done += [(key, sha.hexdigest())] if sha else []
                    key, sha = row.key, hashlib.sha256(row.ids.encode())
                else:
                    sha.update(b"," + row.ids.encode())
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
        if sha:
            yield pd.DataFrame([(key, sha.hexdigest())], columns=["key", "ends_sha256"])
    ordered = ranges.repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
    return ordered.mapInPandas(digest, "key binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each distinct opening of the conversations, the empty one included.

    ``turns`` comes from ``digest_turns``; ``ids`` (``conv_id``) lists further
    conversations, which may have no turns. Turns are ordered by ``turn``, null
    first, and equal ones by their digest. Rows without a ``conv_id`` are left
    out; without conversations there is no row. One conversation's digests, 24
    bytes a turn, must fit a task.

    Returns ``conv_id``, the smallest conversation with that opening; ``depth``
    in turns; ``parent_conv_id``; ``n_convs`` with that opening; ``n_children``,
    distinct next turns; ``n_leaves``, openings in the subtree that nothing
    continues; ``saved_tokens``, the code points that storing each opening of
    the subtree once saves; and ``ends_sha256`` of the ids that end there.
    """
    paths = stored(conversation_paths(turns, ids), "conversation-paths")
    nodes = stored(_expand(_tries(paths)), "conversation-prefixes")
    chain = Window.partitionBy("conv_id")
    saved = F.sum((F.col("n_convs") - 1) * F.col("chars")).over(chain.orderBy(F.desc("depth")))
    placed = nodes.select("*", saved.alias("chain_saved"), F.min("depth").over(chain).alias("chain_top"),
                          F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).over(chain).alias("chain_leaf"))
    placed = stored(placed, "conversation-chains")
    tops = placed.filter("depth = chain_top and depth > 0")
    above = paths.select("conv_id", "keys").join(tops.select("conv_id", "depth", "chain_saved", "chain_leaf"), "conv_id").select(
        F.explode(F.slice("keys", F.lit(1), F.col("depth").cast("int"))).alias("key"), "chain_saved", "chain_leaf", F.lit(0).alias("child"))
    children = placed.filter("depth > 0").select(F.col("parent").alias("key"), F.lit(0), F.lit(0), F.lit(1))
    added = above.union(children).groupBy("key").agg(
        F.sum("chain_saved").alias("saved"), F.sum("chain_leaf").alias("leaves"), F.sum("child").alias("n_children"))
    owners = placed.select(F.col("key").alias("parent"), F.col("conv_id").alias("owner")).join(tops.select("parent").distinct(), "parent", "left_semi")
    parent = F.when(F.col("depth") > F.col("chain_top"), F.col("conv_id")).otherwise(F.col("owner"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return placed.join(added, "key", "left").join(_end_digests(paths), "key", "left").join(owners, "parent", "left").select(
        "conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", zero("n_children").alias("n_children"),
        (F.col("chain_leaf") + zero("leaves")).alias("n_leaves"), (F.col("chain_saved") + zero("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))

"""Similarity join of documents by word shingles, with a token-group matrix.

Documents that are alike are put into groups, and each group keeps the union
of its members' tokens. A document can only be similar to a member of a group
if the union holds enough of the document's tokens, so only groups that pass
this bound are opened. Unions and members are first compared as bitmaps with a
few bits for each token, which never rule out a similar pair; the tokens
themselves are only fetched for the groups that are left, and decide.

Which groups a document is held against comes from block keys. The tokens
(numbers spread evenly) are dealt into so many blocks by value that two
similar sets can't differ in all of them; each non-empty block gives one key,
made of all tokens in it. So similar sets always share a key, while
documents that merely share a common passage rarely do, since the rest of
their tokens falls into the same blocks. No pair of similar documents is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.llm.components import components, tree_roots
from ticksmith.llm.store import keep
from ticksmith.llm.words import blocks, mixed, shingle_sets

#: Members of a group of the matrix; larger groups are dealt into several.
GROUP_ROWS = 256
GROUP_BYTES = 1 << 20
#: Distinct sets that a task remembers so as not to send their keys again.
REMEMBERED = 200_000
#: Into how many buckets ids fall when texts are picked by id; this bounds what is sent to every task.
ID_BUCKETS = 1 << 22


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _set_id(tokens: np.ndarray) -> int:
    """A number for the whole set."""
    return int(_signed(mixed(np.array([np.add.reduce(mixed(tokens ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(tokens))])))[0])


def size_class(n: int, percent: int) -> int:
    """Classes of set sizes; two similar sets are in the same class or in neighbouring ones."""
    return int(np.floor(np.log(n) / -np.log(percent / 100) + 1e-9))


def _most(c: int, percent: int) -> int:
    """A size that no set of class ``c`` exceeds."""
    return int((100 / percent) ** (c + 1) * (1 + 1e-9))


def block_keys(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted token set such that two sets of at least this similarity share one.

    Sets of sizes p and q with similarity t differ in at most
    (1 - t) / (1 + t) * (p + q) tokens. With more blocks than that, one block
    at least is equal. It might be empty in both; so a set with too many empty
    blocks sends keys of further dealings as well, until one is well filled.
    """
    n, out = len(tokens), []
    own = size_class(n, percent)
    for c in (own, own + 1):
        differ = int(Fraction(100 - percent, 100 + percent) * 2 * _most(c, percent))
        count = differ + 1
        count += int(2 * count * np.exp(-n / count))
        turn = 0
        while True:
            dealt = tokens if not turn else np.sort(mixed(tokens + np.uint64(turn)))
            block = ((dealt >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            label = block[first] + np.uint64((c << 40) + (turn << 32))
            out.append(mixed(np.add.reduceat(mixed(dealt), first) ^ mixed(label)))
            if count - len(first) < count - differ:
                break
            turn += 1
            if turn > 64:  # a handful of tokens that fall together again and again: stand in for all empty blocks
                out.append(mixed(np.array([c], dtype=np.uint64)))
                break
    return np.concatenate(out)


def shared(a: bytes, b: bytes) -> int:
    """How many tokens two stored sets share."""
    x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    if len(x) > len(y):
        x, y = y, x
    at = np.searchsorted(y, x)
    at[at == len(y)] = 0
    return int(np.count_nonzero(y[at] == x)) if len(y) else 0


def _rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """A bit for each token, in a power of two of 64-bit words with 4 to 8 bits for each."""
    size = max(64, 1 << (4 * len(tokens) - 1).bit_length())
    bits = np.zeros(size, dtype=bool)
    bits[(tokens & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """Bitmaps (in the last axis) cut down to so many 64-bit words, as if made in that size."""
    while bits.shape[-1] > words:
        half = bits.shape[-1] // 2
        bits = bits[..., :half] | bits[..., half:]
    return bits


def may_be_similar(a: np.ndarray, size_a: int, b: np.ndarray, sizes_b: np.ndarray, percent: int) -> np.ndarray:
    """Which bitmaps in the rows of ``b`` may belong to a set similar to that of ``a``: each bit that differs stands for a token that does."""
    words = min(a.shape[-1], b.shape[-1])
    differ = np.bitwise_count(folded(a, words) ^ folded(b, words)).sum(axis=-1, dtype=np.int64)
    both, differ = size_a + sizes_b, np.maximum(differ, abs(sizes_b - size_a))
    return 100 * (both - differ) >= percent * (both + differ)


def set_sizes(docs: DataFrame, words: int) -> DataFrame:
    """(id, n, node, bits) for each row of (id, text): the size of its shingle set, a number that equal sets share, and a bitmap."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, node, bits = [], [], []
            for block in blocks(batch.column("text")):
                for tokens in shingle_sets(block, words):
                    n.append(len(tokens))
                    node.append(_set_id(tokens))
                    bits.append(bitmap(tokens).tobytes())
            yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), pa.array(node, pa.int64()), pa.array(bits, pa.binary())], ["id", "n", "node", "bits"])

    return docs.mapInArrow(sizes, "id long, n long, node long, bits binary")


def _keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(key, node): the block keys of each set, equal sets once for each task."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            for block in blocks(batch.column("text")):
                node, found = [], []
                for tokens in shingle_sets(block, words):
                    if len(tokens) and (x := _set_id(tokens)) not in known:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known.add(x)
                        own = block_keys(tokens, percent)
                        found.append(own)
                        node.append(np.full(len(own), x, dtype=np.int64))
                if node:
                    yield pa.record_batch([pa.array(_signed(np.concatenate(found))), pa.array(np.concatenate(node))], ["key", "node"])

    return docs.mapInArrow(keys, "key long, node long")


def texts_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The (id, text) of ``rows`` whose id is in the column ``chosen`` of ``ids``.

    Texts whose id falls into no bucket of a chosen one are left out where they
    lie, so a few texts are shuffled to meet their ids and not all.
    """
    bucket = lambda c: F.pmod(F.xxhash64(c), F.lit(ID_BUCKETS))
    buckets = ids.select(bucket("chosen").alias("bucket")).distinct()
    near = rows.join(F.broadcast(buckets), bucket("id") == F.col("bucket"), "left_semi")
    return near.join(ids.select("chosen").distinct(), F.col("id").eqNullSafe(F.col("chosen"))).select("id", "text")


def _tokens(docs: DataFrame, words: int) -> DataFrame:
    """(node, tokens) for each row of (id, text)."""

    def tokens_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                sets = list(shingle_sets(block, words))
                yield pa.record_batch([pa.array([_set_id(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "tokens"])

    return docs.mapInArrow(tokens_of, "node long, tokens binary")


@F.pandas_udf(T.LongType())
def shared_tokens(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many tokens two stored sets share."""
    return pd.Series([shared(x, y) for x, y in zip(a, b)], dtype="int64")


@F.pandas_udf(T.BinaryType())
def union_tokens(sets: pd.Series) -> pd.Series:
    """The union of a group's stored sets."""
    return pd.Series([np.unique(np.concatenate([np.frombuffer(x, dtype=np.uint64) for x in group])).tobytes() for group in sets])


def _alike(percent: int):
    """Whether two bitmaps may belong to similar sets."""

    @F.pandas_udf(T.BooleanType())
    def alike(a: pd.Series, size_a: pd.Series, b: pd.Series, size_b: pd.Series) -> pd.Series:
        read = lambda x: np.frombuffer(x, dtype=np.uint64)
        return pd.Series([bool(may_be_similar(read(x), m, read(y), np.int64(n), percent)) for x, m, y, n in zip(a, size_a, b, size_b)], dtype=bool)

    return alike


def _similar(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (a, b) of sets, those that are similar."""
    size = lambda c: (F.octet_length(c) / 8).cast("long")
    both = pairs.join(tokens.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a").join(
        tokens.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b"
    )
    counted = both.select("a", "b", (size("x") + size("y")).alias("n"), shared_tokens("x", "y").alias("common"))
    return counted.where(100 * F.col("common") >= percent * (F.col("n") - F.col("common"))).select("a", "b")


def _qualifying(percent: int):
    """The pairs of groups to open: a member of one passes the bound by the other's union, and its bitmap may be similar to a member's."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                sides = []
                for side in ("x", "y"):
                    members = batch.column(side)[row].values
                    root, n = (members.field(c).to_numpy() for c in ("root", "n"))
                    sides.append((root, n, np.frombuffer(b"".join(members.field("bits").to_pylist()), dtype=np.uint64).reshape(len(n), -1)))
                (root_x, n_x, x), (root_y, n_y, y) = sides
                words = min(x.shape[1], y.shape[1])
                x, y = folded(x, words), folded(y, words)
                union = np.bitwise_or.reduce(y, axis=0)
                # Tokens that share a bit with another of their own set may all be in the union.
                overlap = n_x - np.bitwise_count(x & ~union).sum(axis=1, dtype=np.int64)
                found.append(any(
                    (may_be_similar(x[i], n_x[i], y, n_y, percent) & (root_y != root_x[i])).any() for i in np.flatnonzero(100 * overlap >= percent * n_x)
                ))
            yield batch.select(["group", "other"]).filter(pa.array(found, pa.bool_()))

    return pairs


def _opened(percent: int):
    """Links between the roots of two groups' members, comparing those only that the bound by token union lets through.

    Members that are known to be connected already are left alone.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up: dict[int, int] = {}

        def top(x: int) -> int:
            while (y := up.get(x, x)) != x:
                up[x] = up.get(y, y)
                x = y
            return x

        for batch in batches:
            a, b = [], []
            for row in range(batch.num_rows):
                asked, others = batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
                union = batch.column(2)[row].as_py()
                sets = [np.frombuffer(x["tokens"], dtype=np.uint64) for x in others]
                sizes = np.array([len(x) for x in sets])
                whole, first = np.concatenate(sets), np.cumsum(sizes) - sizes
                for query in asked:
                    own = np.frombuffer(query["tokens"], dtype=np.uint64)
                    if all(top(x["root"]) == top(query["root"]) for x in others) or 100 * shared(query["tokens"], union) < percent * len(own):
                        continue
                    at = np.searchsorted(own, whole)
                    at[at == len(own)] = 0
                    common = np.add.reduceat((own[at] == whole).astype(np.int64), first)
                    for i in np.flatnonzero(100 * common >= percent * (sizes + len(own) - common)):
                        if top(others[i]["root"]) != top(query["root"]):
                            up[top(others[i]["root"])] = top(query["root"])
                            a.append(query["root"])
                            b.append(others[i]["root"])
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return links


def similar_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """For each document the size of its shingle set and the smallest id reachable by links.

    Two documents are linked when 100 * shared shingles >= ``percent`` * all
    their shingles. Returns a row (id_column, n_shingles, component_id) for
    each input row; other columns of ``docs`` are ignored. A null or empty
    text has no shingles and links with nothing; rows with a null id are
    linked, but don't give a component its name. Repeated rows are equal sets.

    Equal sets count as one from the start. A first pass compares each set
    with the one it shares most keys with, which joins large groups of near
    copies at a cost in proportion to their size. The token-group matrix then
    settles only what is still apart.
    """
    rows = _rows(docs, id_column, text_column)
    sizes = keep(set_sizes(rows, words), "sizes")
    named = sizes.where("n > 0").groupBy("node").agg(F.min("id").alias("id"))

    by_key = Window.partitionBy("key").orderBy("node")
    meets = keep(
        _keys(rows, words, percent).withColumn("first", F.first("node").over(by_key)).where("node <> first").distinct(), "meets"
    )
    met = meets.select("node").union(meets.select("first")).distinct()
    nodes = keep(sizes.where("n > 0").join(met, "node").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits")), "nodes")

    def tokens_for(some: DataFrame) -> DataFrame:
        """The tokens of these sets, from a text that has them."""
        chosen = keep(nodes.join(some.distinct(), "node").select("node", F.col("id").alias("chosen")), "chosen")
        found = _tokens(texts_of(rows, chosen), words).join(chosen.select("node"), "node")
        return keep(found.groupBy("node").agg(F.first("tokens").alias("tokens")), "tokens")

    nearest = keep(
        meets.groupBy("node", "first")
        .count()
        .groupBy(F.col("node").alias("a"))
        .agg(F.max_by("first", F.struct("count", "first")).alias("b")),
        "nearest",
    )
    side = lambda name, bits: nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("bits").alias(bits))
    likely = nearest.join(side("a", "x"), "a").join(side("b", "y"), "b").where(_alike(percent)("x", "n_a", "y", "n_b"))
    likely = keep(likely.select("a", "b"), "likely")
    # Each set has one link at most, to a smaller number, so these links are trees.
    tokens = tokens_for(likely.select(F.col("a").alias("node")).union(likely.select("b")))
    roots = tree_roots(_similar(likely, tokens, percent), "a", "b")
    crowds = tree_roots(nearest, "a", "b").withColumnRenamed("root", "crowd")

    # Sets with a common root form groups of their own, single ones those of their crowd.
    placed = nodes.select("node", "n", F.octet_length("bits").alias("class")).join(roots, "node", "left").join(crowds, "node", "left")
    placed = placed.select("node", "n", "class", F.coalesce("root", "node").alias("root"), F.coalesce("crowd", "node").alias("crowd"))
    linked = roots.select("root").distinct().withColumnRenamed("root", "linked")
    placed = placed.join(linked, F.col("root") == F.col("linked"), "left")
    placed = keep(placed.select("node", "n", "root", "linked", F.coalesce("linked", "crowd").alias("of"), "class"), "placed")
    size = F.greatest(F.count(F.lit(1)) / GROUP_ROWS, 8 * F.sum("n") / GROUP_BYTES)
    parts = placed.groupBy("of", "class").agg(F.ceil(size).alias("parts"))
    group = F.xxhash64("of", "class", F.pmod(F.xxhash64("node"), F.col("parts"))).alias("group")
    grouped = keep(placed.join(parts, ["of", "class"]).select("node", "root", "linked", group), "groups")

    members = meets.select("key", "node").union(meets.select("key", "first").distinct()).join(grouped, "node")
    held = members.groupBy("key", "group", "linked").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n"))
    # The root that most sets of a key have; its groups needn't meet each other.
    main = held.groupBy("key").agg(F.min("low").alias("lowest"), F.max("high").alias("highest"), F.max_by("linked", F.struct(F.col("linked").isNotNull(), "n", "linked")).alias("main"))
    held = held.join(main.where("lowest <> highest").select("key", "main"), "key").select("key", "group", "linked", "main")
    # Near copies share many keys; of those that bring the same groups together, one is enough.
    together = held.groupBy("key").agg(*[F.bit_xor(F.xxhash64("group", F.lit(i))).alias(f"mark_{i}") for i in (1, 2)], F.count(F.lit(1)).alias("groups"), F.first("main").alias("main"))
    one = together.groupBy("mark_1", "mark_2", "groups", "main").agg(F.min("key").alias("key")).select("key")
    held = keep(held.join(one, "key"), "apart")
    rest = held.where("NOT linked <=> main OR linked IS NULL").select("key", "group", "linked")
    others = held.select("key", F.col("group").alias("other"), F.col("linked").alias("theirs"), "main")
    # Two groups of the rest meet once, not from both sides.
    asked = rest.join(others, "key").where("(group <= other OR theirs <=> main AND theirs IS NOT NULL) AND (linked IS NULL OR NOT linked <=> theirs)")
    asked = asked.select(F.least("group", "other").alias("group"), F.greatest("group", "other").alias("other")).distinct()
    matrix = grouped.join(nodes.select("node", "n", "bits"), "node").groupBy("group").agg(F.collect_list(F.struct("root", "n", "bits")).alias("x"))
    matrix = keep(matrix, "matrix")
    asked = asked.join(matrix, "group").join(matrix.select(F.col("group").alias("other"), F.col("x").alias("y")), "other")
    asked = keep(asked.select("group", "other", "x", "y").mapInArrow(_qualifying(percent), "group long, other long"), "asked")

    opened = asked.select("group").union(asked.select("other")).distinct()
    opened = grouped.join(opened, "group").select("node", "root", "group")
    opened = opened.join(tokens_for(opened.select("node")), "node").groupBy("group").agg(F.collect_list(F.struct("node", "root", "tokens")).alias("members"))
    opened = keep(opened.withColumn("union", union_tokens("members.tokens")), "opened")
    other = opened.select(F.col("group").alias("other"), F.col("members").alias("others"), "union")
    more = asked.join(opened.select("group", "members"), "group").join(other, "other").select("members", "others", "union")
    more = more.mapInArrow(_opened(percent), "a long, b long")

    tops = components(more, "a", "b").select(F.col("node").alias("root"), F.col("root").alias("top"))
    placed = named.join(roots, "node", "left").select("node", "id", F.coalesce("root", "node").alias("root"))
    placed = placed.join(tops, "root", "left").select("node", "id", F.coalesce("top", "root").alias("top"))
    names = placed.groupBy("top").agg(F.min("id").alias("component_id"))
    result = placed.select("node", "top").join(names, "top").select("node", "component_id")
    return sizes.join(result, "node", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )

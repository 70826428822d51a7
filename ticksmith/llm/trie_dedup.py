"""Exact duplicates of texts, owned by compressed radix tries.

Texts that are equal after folding white space form a group; the row with the
smallest id owns it. Each task first puts its own texts into a trie, so a text
that fills a third of the table leaves a task as one row. The remaining texts
are dealt by length and content hash, and a trie of full byte strings for each
such key decides which are really equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a trie holds before it gives its largest subtree away.
TRIE_BYTES = 48 << 20
OUT_BYTES = 8 << 20


def folded(text: str | Column) -> Column:
    """The text with each run of spaces, tabs and line breaks as one space; null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    step = 16
    while step < high and a[low:step] == b[low:step]:
        low, step = step, step * 4
    high = min(high, step)
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low if low == high or a[low : low + 1] != b[low : low + 1] else low + 1


class Node:
    """A trie node: branches by first byte, and for a text that ends here its smallest id and its count."""

    __slots__ = ("branches", "owner", "count")

    def __init__(self) -> None:
        self.branches: dict[int, tuple[bytes, Node]] = {}
        self.owner: int | None = None
        self.count = 0


class PatriciaTrie:
    """Full byte strings in a compressed radix trie whose ends know their smallest identifier."""

    def __init__(self) -> None:
        self.root = Node()
        self.held = 0

    def add(self, text: bytes, owner: int | None, count: int = 1) -> None:
        node = self.root
        while text:
            branch = node.branches.get(text[0])
            if branch is None:
                node.branches[text[0]] = (text, end := Node())
                self.held += len(text) + 200
                node = end
                break
            label, below = branch
            n = _common(label, text)
            if n < len(label):
                middle = Node()
                middle.branches[label[n]] = (label[n:], below)
                node.branches[text[0]] = (label[:n], middle)
                self.held += 200
                below = middle
            node, text = below, text[n:]
        node.count += count
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def ends(self, start: tuple[bytes, Node] | None = None) -> Iterator[tuple[bytes, int | None, int]]:
        """(text, smallest id, count) of every text below ``start``."""
        stack = [(b"", *(start or (b"", self.root)))]
        while stack:
            # Joined only now, so that waiting branches don't hold copies of their texts.
            before, label, node = stack.pop()
            text = before + label
            if node.count:
                yield text, node.owner, node.count
            stack.extend((text, label, below) for label, below in node.branches.values())

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Give away the texts of the root's subtree that holds most bytes."""
        weigh = lambda branch: sum(len(text) for text, _, _ in self.ends(branch))
        if not self.root.branches:
            return
        first = max(self.root.branches, key=lambda k: weigh(self.root.branches[k]))
        branch = self.root.branches.pop(first)
        self.held = 0
        for text, _, _ in self.ends():
            self.held += len(text) + 200
        yield from self.ends(branch)


def _batches(rows: Iterator[tuple], schema: pa.Schema, sized: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded bytes; ``sized``: position of the long column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + (len(row[sized]) if sized is not None else 0)
        if size >= OUT_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct texts of a task with their smallest id and count."""

    def rows() -> Iterator[tuple]:
        trie = PatriciaTrie()
        for batch in batches:
            for owner, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
                trie.add(text.as_py(), owner)
                while trie.held > TRIE_BYTES:
                    yield from trie.spill()
        yield from trie.ends()

    schema = pa.schema([("text", pa.binary()), ("owner", pa.int64()), ("count", pa.int64())])
    yield from _batches(rows(), schema, sized=0)


def _owned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal texts, from rows sorted by key."""

    def rows() -> Iterator[tuple]:
        trie, last = PatriciaTrie(), None
        for batch in batches:
            for length, mark, text, owner, count in zip(*(c.to_pylist() for c in batch.columns)):
                if (length, mark) != last:
                    yield from ((hashlib.sha256(t).hexdigest(), o, n) for t, o, n in trie.ends())
                    trie, last = PatriciaTrie(), (length, mark)
                trie.add(text, owner, count)
        yield from ((hashlib.sha256(t).hexdigest(), o, n) for t, o, n in trie.ends())

    yield from _batches(rows(), pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())]))


def text_owners(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(text_sha256, keep_id, group_size): each distinct folded text, the smallest id that has it, and its rows.

    The digest is that of the folded text in UTF-8. keep_id is null if all
    rows of the group have a null id.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), folded(text_column).alias("text"))
    texts = rows.mapInArrow(_combined, "text binary, owner long, count long")
    keyed = texts.select(F.octet_length("text").alias("length"), F.xxhash64("text").alias("mark"), "text", "owner", "count")
    dealt = keyed.repartition("length", "mark").sortWithinPartitions("length", "mark")
    return dealt.mapInArrow(_owned, "text_sha256 string, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each row the row that stays of its group of equal texts.

    Returns (id_column, keep_id, group_size, kept, text_sha256) for each input
    row; null counts as an empty text, and other columns are ignored. Rows
    that repeat the id that stays are all marked as kept; a row with a null id
    is kept only if its group has no other.
    """
    owners = text_owners(docs, id_column, text_column)
    rows = docs.select(F.col(id_column), F.sha2(folded(text_column), 256).alias("text_sha256"))
    return rows.join(owners, "text_sha256").select(
        id_column, "keep_id", "group_size", F.col(id_column).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )

"""Near-duplicate documents by SimHash fingerprint, found with BK-trees.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it set.  Documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form one component.

Two fingerprints within ``radius`` bits agree on at least one of
``radius + 1`` blocks of bits, so fingerprints are dealt to shards by block
value and every shard gets a BK-tree of its own: a node's children are keyed by
their Hamming distance to it, and a search follows only the edges within the
radius.  A shard that would grow too large is dealt again by blocks of the bits
its members don't share yet, which loses no link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.components import components
from martlake.llm.tables import cut, keep_rows, read

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
#: Fingerprints that one BK-tree may hold.
TREE_SIZE = 2048


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs``: its doc_id and its fingerprint as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((fingerprint(x.as_py(), words) for x in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "mark"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, mark long")


class BKTree:
    """Fingerprints in a tree whose edges carry the distance of child to parent."""

    def __init__(self) -> None:
        self.marks: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, mark: int) -> int:
        """Insert ``mark`` and return its number."""
        new = len(self.marks)
        self.marks.append(mark)
        self.children.append({})
        at = 0
        while at != new:
            at = self.children[at].setdefault((self.marks[at] ^ mark).bit_count(), new)
        return new

    def near(self, mark: int, radius: int) -> list[int]:
        """Numbers of all members within ``radius`` bits of ``mark``."""
        found, todo = [], [0] if self.marks else []
        while todo:
            at = todo.pop()
            distance = (self.marks[at] ^ mark).bit_count()
            if distance <= radius:
                found.append(at)
            edges = self.children[at]
            todo.extend(edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges)
        return found


def tree_links(marks: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join all members within ``radius`` of each other: at most one per member."""
    tree, parent, links = BKTree(), list(range(len(marks))), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, mark in enumerate(marks):
        for j in tree.near(mark, radius):
            if (a := root(i)) != (b := root(j)):
                parent[a] = b
                links.append((i, j))
        tree.add(mark)
    return links


def split_mask(mask: int, parts: int) -> list[int]:
    """``mask`` extended in turn by each of ``parts`` blocks of the bits it lacks."""
    free = [1 << b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(free[i::parts]) for i in range(parts) if free[i::parts]]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _dealt(marks: DataFrame, masks: list[int], parts: int) -> DataFrame:
    """Each row once for every extension of the bits its shard has in common."""
    wider = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(w)) for w in split_mask(m, parts)]))])
    return marks.withColumn("mask", F.explode(wider[F.col("mask")])).withColumn("shared", F.col("mark").bitwiseAND(F.col("mask")))


def fingerprint_links(marks: DataFrame, radius: int = RADIUS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` between the vertices of distinct fingerprints within ``radius`` bits.

    ``marks`` has ``mark`` (distinct) and ``vertex``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for shard in batch["members"].to_pylist():
                for i, j in tree_links([m["mark"] & (1 << BITS) - 1 for m in shard], radius):
                    a.append(shard[i]["vertex"])
                    b.append(shard[j]["vertex"])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    parts, masks, found = radius + 1, [0], None
    todo = marks.select("mark", "vertex", F.lit(0).cast("long").alias("mask"))
    while True:
        dealt = _dealt(todo, masks, parts)
        masks = sorted({w for m in masks for w in split_mask(m, parts)})
        sizes = cut(dealt.groupBy(F.col("mask").alias("m"), F.col("shared").alias("s")).agg(F.count("*").alias("n")).where("n > 1"))
        sized = dealt.join(sizes, (F.col("mask") == F.col("m")) & (F.col("shared") == F.col("s")))
        shards = sized.where(F.col("n") <= tree_size).groupBy("mask", "shared").agg(F.collect_list(F.struct("mark", "vertex")).alias("members"))
        links = shards.select("members").mapInArrow(search, "a long, b long")
        found = links if found is None else found.union(links)
        if sizes.where(F.col("n") > tree_size).isEmpty():
            return found
        todo = cut(sized.where(F.col("n") > tree_size).select("mark", "vertex", "mask"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every row of ``docs``.

    Returns doc_id, fingerprint (16 lower-case hex digits) and component_id, the
    smallest doc_id that can be reached over links.  Null, empty and blank texts
    have fingerprint zero and are linked like any other.  Rows with a null
    doc_id take part and get the component of their fingerprint (null if no
    row with an id is in reach).  Repeated rows give repeated results, an empty
    table gives an empty one.  Other columns are not read.
    """
    marked = cut(fingerprints(docs, words))
    vertices = cut(marked.where("doc_id is not null").groupBy("mark").agg(F.min("doc_id").alias("vertex")))
    groups = components(fingerprint_links(vertices, radius))
    classes = vertices.join(groups, "vertex", "left").select("mark", F.coalesce("component", "vertex").alias("component_id"))
    return marked.join(classes, "mark", "left").select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def documents_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole documents table."""
    return near_duplicates(read(spark, folder, "documents"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of each near-duplicate group.

    Of rows that share this id one stays.  Rows without a doc_id all stay, because
    nothing tells them apart.  An empty table gives an empty one.
    """
    first = cut(near_duplicates(docs).where("doc_id = component_id").groupBy("doc_id").count())
    kept = keep_rows(docs, first.where("count = 1")).unionByName(docs.where(docs["doc_id"].isNull()))
    if first.where("count > 1").isEmpty():
        return kept
    return kept.unionByName(keep_rows(docs, first.where("count > 1")).dropDuplicates(["doc_id"]))

"""Remove passages that an earlier document has already.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller doc_id.  Equal strings are brought together by sorting
suffixes (:mod:`martlake.llm.suffixes`), but only where it can matter:

1. Every string of ``LENGTH`` bytes has an anchor, its ``ANCHOR`` bytes with the
   smallest hash.  Equal strings have equal anchors, and neighbouring strings
   mostly share one, so a document has few.
2. Anchors that only one chunk of documents has can't repeat.  (Chunks are
   compared by anchor; within a chunk, documents are.)
3. The text around the others goes to its anchor's bucket, once per chunk.  A
   bucket sorts all suffixes of these texts and finds for every string the
   smallest document that has it.
4. Each chunk marks and removes what its documents have from smaller ones.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.suffixes import PADDING, sort_suffixes
from martlake.llm.tables import read

LENGTH = 50
ANCHOR = 16
#: Bytes of text that one chunk of documents has on average.
CHUNK_BYTES = 12_000_000
#: Strings whose anchors are looked for together (places fit the low bits of a key).
BLOCK = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
#: Stands for the id of rows without one: no document is after them.
LAST = np.iinfo(np.int64).max


def _anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of every string of a text: the place and the hash of its anchor (the leftmost of equal ones)."""
    places, hashes = [], []
    span = LENGTH - ANCHOR + 1
    for start in range(0, len(text) - LENGTH + 1, BLOCK):
        part = text[start : start + BLOCK + LENGTH - 1]
        words = np.ndarray(len(part) - 7, "<u8", np.ascontiguousarray(part), strides=(1,))
        a, b = words[:-8], words[8:]
        mixed = (a ^ (a >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) ^ b
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        low, width = (mixed & ~PLACE) | np.arange(len(mixed), dtype=np.uint64), 1
        while width * 2 <= span:
            low, width = np.minimum(low[:-width], low[width:]), width * 2
        if width < span:
            low = np.minimum(low[: len(low) - (span - width)], low[span - width :])
        places.append((low & PLACE).astype(np.int64) + start)
        hashes.append(low & ~PLACE)
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


class Chunk:
    """Documents of a chunk in one text, cut into runs of strings that share an anchor."""

    def __init__(self, table: pa.Table) -> None:
        ids = table["doc_id"].to_pylist()
        texts = [(t or "").encode() for t in table["text"].to_pylist()]
        order = sorted(range(len(ids)), key=lambda i: (LAST if ids[i] is None else ids[i], texts[i]))
        self.ids, self.texts = [ids[i] for i in order], [texts[i] for i in order]
        self.doc = np.array([LAST if i is None else i for i in self.ids], np.int64)
        self.size = np.array([*map(len, self.texts)], np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.blob = b"".join(self.texts)
        place, anchor = _anchors(np.frombuffer(self.blob, np.uint8))
        cut = np.zeros(len(place) + 1, bool)
        cut[:1] = True
        cut[1:-1] = place[1:] != place[:-1]
        long_ = self.size >= LENGTH
        cut[self.first[self.first < len(cut)]] = True
        ends = self.first[long_] + self.size[long_] - LENGTH + 1  # from here strings would reach into the next document
        cut[ends] = True
        inside = np.zeros(len(place) + 1, np.int8)
        inside[self.first[long_]] += 1
        inside[ends] -= 1
        start = np.flatnonzero(cut[:-1])
        strings = np.diff(np.append(start, len(place)))
        kept = np.cumsum(inside)[start] > 0 if len(start) else np.zeros(0, bool)
        self.start, self.strings = start[kept], strings[kept]
        self.anchor = anchor[self.start]
        self.owner = np.searchsorted(self.first, self.start, "right") - 1

    def run(self, i: int) -> bytes:
        return self.blob[self.start[i] : self.start[i] + self.strings[i] + LENGTH - 1]


def _table(schema: str, **columns: list) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array(columns[name], kinds[kind]) for name, kind in fields})


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


ANCHORS = "bucket long, chunk long, anchors binary"
SHARED = "chunk long, anchors binary"
RUNS = "bucket long, chunk long, run binary, anchor binary, strings binary, low binary, high binary, text binary"
FOUND = "chunk long, run binary, from binary, to binary, low binary"
KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _by_bucket(anchor: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Places of the anchors of each bucket."""
    bucket = (anchor >> np.uint64(40)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    return [(int(bucket[part[0]]), part) for part in np.split(order, cuts[1:]) if len(part)]


def _repeated_anchors(table: pa.Table) -> pa.Table:
    """Which anchors of a bucket more than one chunk has, by chunk."""
    held = [np.frombuffer(x, "<u8") for x in table["anchors"].to_pylist()]
    every = np.sort(np.concatenate(held))
    more = np.unique(every[1:][every[1:] == every[:-1]])
    shared = [a[np.isin(a, more, assume_unique=True)].tobytes() for a in held]
    chunks = [(c, a) for c, a in zip(table["chunk"].to_pylist(), shared) if a]
    return _table(SHARED, chunk=[c for c, _ in chunks], anchors=[a for _, a in chunks])


def _spread(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans: each span's value, and all its places, one span after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(values, counts), np.repeat(starts - before, counts) + np.arange(counts.sum())


def _smallest_documents(table: pa.Table) -> pa.Table:
    """For the runs of a bucket, the smallest document that has each of their strings.

    Only strings that a smaller document than the run's last one has are
    returned, as spans (``from``, ``to``) of one such document (``low``).
    """
    strings, anchor = _joined(table["strings"], "u1").astype(np.int64), _joined(table["anchor"], "<u8")
    low, high = _joined(table["low"], "<i8"), _joined(table["high"], "<i8")
    run, blob = _joined(table["run"], "<u4"), b"".join(table["text"].to_pylist())
    chunk = np.repeat(table["chunk"].to_numpy(), [len(x) // 4 for x in table["run"].to_pylist()])
    size = strings + LENGTH - 1
    at = np.cumsum(size) - size
    # equal runs are sorted once
    numbers: dict[bytes, int] = {}
    same = np.array([numbers.setdefault(blob[a : a + n], len(numbers)) for a, n in zip(at.tolist(), size.tolist())])
    first = np.unique(same, return_index=True)[1]
    least = np.full(len(first), LAST)
    np.minimum.at(least, same, low)
    n_strings, begin = strings[first], at[first]
    owner, start = _spread(np.arange(len(first)), begin, n_strings)
    lowest = least[owner]
    _, place, rivals = np.unique(anchor[first], return_inverse=True, return_counts=True)
    open_ = np.flatnonzero((rivals[place] > 1)[owner])
    if len(open_):
        text = np.frombuffer(blob + bytes(LENGTH + PADDING), np.uint8)
        order, group = sort_suffixes(text, start[open_], LENGTH)
        heads = np.flatnonzero(np.diff(group, prepend=-1))
        smallest = np.minimum.reduceat(lowest[open_[order]], heads)
        lowest[open_[order]] = np.repeat(smallest, np.diff(np.append(heads, len(group))))
    # spans of strings with one smallest document
    heads = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(lowest, prepend=0) != 0))
    span_run, span_low = owner[heads], lowest[heads]
    span_from = start[heads] - begin[span_run]
    span_to = span_from + np.diff(np.append(heads, len(owner)))
    spans = np.bincount(span_run, minlength=len(first))
    which, span = _spread(np.arange(len(same)), (np.cumsum(spans) - spans)[same], spans[same])
    told = span_low[span] < high[which]
    which, span = which[told], span[told]
    out = []
    order = np.argsort(chunk[which], kind="stable")
    cuts = np.flatnonzero(np.diff(chunk[which][order], prepend=-1))
    for part in np.split(order, cuts[1:]) if len(order) else ():
        w, s = which[part], span[part]
        out.append((int(chunk[w[0]]), run[w].tobytes(), span_from[s].astype("u1").tobytes(), span_to[s].astype("u1").tobytes(), span_low[s].tobytes()))
    return _table(FOUND, **dict(zip(("chunk", "run", "from", "to", "low"), zip(*out) if out else [[]] * 5)))


def _kept(docs: pa.Table, found: pa.Table) -> pa.Table:
    """What is left of a chunk's documents."""
    chunk = Chunk(docs)
    edges = np.zeros(len(chunk.blob) + 1, np.int32)
    run, low = _joined(found["run"], "<u4").astype(np.int64), _joined(found["low"], "<i8")
    begin, end = (_joined(found[c], "u1").astype(np.int64) for c in ("from", "to"))
    if len(run):
        order = np.argsort(run, kind="stable")
        run, low, begin, end = run[order], low[order], begin[order], end[order]
        heads = np.flatnonzero(np.diff(run, prepend=-1))
        counts = np.diff(np.append(heads, len(run)))
        numbers = {chunk.run(r): i for i, r in enumerate(run[heads].tolist())}
        maybe = np.flatnonzero(np.isin(chunk.anchor, chunk.anchor[run[heads]]))
        number = np.array([numbers.get(chunk.run(i), -1) for i in maybe.tolist()])
        maybe, number = maybe[number >= 0], number[number >= 0]
        which, span = _spread(maybe, heads[number], counts[number])
        gone = low[span] < chunk.doc[chunk.owner[which]]
        which, span = which[gone], span[gone]
        np.add.at(edges, chunk.start[which] + begin[span], 1)
        np.add.at(edges, chunk.start[which] + end[span] + LENGTH - 1, -1)
    removed = np.cumsum(edges[:-1]) > 0
    text, rows = np.frombuffer(chunk.blob, np.uint8), []
    for doc_id, data, a, n in zip(chunk.ids, chunk.texts, chunk.first.tolist(), chunk.size.tolist()):
        gone = removed[a : a + n]
        count = int(np.count_nonzero(gone))
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]) if count else 0
        kept = text[a : a + n][~gone].tobytes() if count else data
        rows.append((doc_id, n, count, spans, hashlib.sha256(kept).hexdigest(), kept))
    return _table(KEPT, **dict(zip(("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"), zip(*rows))))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the passages that smaller doc_ids have.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and kept (the remaining bytes; a cut may fall inside a
    character).  Null texts count as empty.  Matches never cross documents and
    are judged on the texts as given.  Rows without a doc_id come after all
    others; rows with equal doc_id don't remove from each other.  An empty table
    gives an empty result.  Other columns are not read.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(size // CHUNK_BYTES) + 1
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.pmod(F.xxhash64("doc_id"), F.lit(n)).alias("chunk"))

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        found = np.unique(chunk.anchor)
        parts = _by_bucket(found, n)
        return _table(ANCHORS, bucket=[b for b, _ in parts], chunk=[key[0].as_py()] * len(parts), anchors=[found[p].tobytes() for _, p in parts])

    def runs(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        chunk = Chunk(table)
        by_doc = np.unique(np.rec.fromarrays([chunk.anchor, chunk.owner]))["f0"]
        here = by_doc[1:][by_doc[1:] == by_doc[:-1]]  # more than one document has them
        wanted = np.flatnonzero(np.isin(chunk.anchor, np.concatenate([here, _joined(shared["anchors"], "<u8")])))
        numbers: dict[bytes, int] = {}
        same = np.array([numbers.setdefault(chunk.run(i), len(numbers)) for i in wanted.tolist()], np.int64)
        head = np.unique(same, return_index=True)[1]
        doc = chunk.doc[chunk.owner[wanted]]
        low, high = np.full(len(head), LAST), np.zeros(len(head), np.int64) - LAST
        np.minimum.at(low, same, doc)
        np.maximum.at(high, same, doc)
        run = wanted[head]
        texts, out = list(numbers), []
        for bucket, p in _by_bucket(chunk.anchor[run], n):
            columns = run[p].astype("<u4"), chunk.anchor[run[p]], chunk.strings[run[p]].astype("u1"), low[p], high[p]
            out.append((bucket, key[0].as_py(), *(c.tobytes() for c in columns), b"".join(texts[i] for i in p.tolist())))
        names = [f.split()[0] for f in RUNS.split(", ")]
        return _table(RUNS, **dict(zip(names, zip(*out) if out else [[]] * len(names))))

    by_chunk = rows.groupBy("chunk")
    shared = by_chunk.applyInArrow(anchors, ANCHORS).groupBy("bucket").applyInArrow(_repeated_anchors, SHARED)
    around = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(runs, RUNS)
    found = around.groupBy("bucket").applyInArrow(_smallest_documents, FOUND.replace("from", "`from`").replace("to ", "`to` "))
    return by_chunk.cogroup(found.groupBy("chunk")).applyInArrow(_kept, KEPT)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the whole documents table, as sizes and digests of what is kept."""
    return remove_repeats(read(spark, folder, "documents")).drop("kept")

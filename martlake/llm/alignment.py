"""How the tokens of two tokenizers correspond, counted over a whole corpus.

Both tokenizers cut a text at places of their own.  Where both cut, groups of
tokens correspond exactly; inside a group, tokens are linked if their bytes
overlap.  How often two ids are linked in the whole corpus tells which of them
correspond, for example to carry embeddings from one vocabulary to the other.

Counting is external.  Documents are encoded in blocks.  A block's linked pairs
are dealt by the second tokenizer's id (the radix) into sorted, zstd-compressed
runs, and a heap merges all runs of a radix, which counts every pair.  Pairs come
in the order of the second id, so its highest count is known as soon as its pairs
have passed, and the counts stream back to the blocks that hold the pairs.  A
pair of common tokens is one entry per block, however many documents have it.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martlake.llm.tables import cut, read

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Links that a block of documents collects before it is closed (8 bytes each).
BLOCK_LINKS = 4_000_000
#: Words that a worker remembers.
REMEMBERED = 900_000
#: Fewest and most parts that the pairs are dealt to; between them, one for each input partition.
RADICES = (64, 4096)
#: A space that the first tokenizer may keep apart from what follows.
LOOSE_SPACE = re.compile(r" (?=\s|$)")
#: Where both tokenizers always cut: before a space after another character, if a visible one follows.
WORD_START = re.compile(r"(?<=[^ ])(?= \S)")


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own code, the letters from U+0100
    on for all other bytes in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes words with both tokenizers and remembers how their tokens correspond.

    A word is numbered when it is first seen; ``links`` (pairs as ``b << 32 | a``),
    ``groups``, ``n_a`` and ``n_b`` hold what is known about it.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.first, self.second = Tokenizer.from_file(byte_file), SentencePieceProcessor(model_file=piece_file)
        self.first.encode_special_tokens = True
        letters = byte_letters()
        self.first_bytes = {i: bytes(letters.get(c, 0) for c in token) for token, i in self.first.get_vocab().items()}
        sp = self.second
        pieces = map(sp.id_to_piece, range(sp.get_piece_size()))
        self.second_bytes = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.lossy: set[str] = set()
        self.links: list[bytes] = []
        self.groups: list[str] = []
        self.n_a: list[int] = []
        self.n_b: list[int] = []

    def learn(self, words: list[str]) -> None:
        """Align new words; those that a tokenizer doesn't give back byte by byte are lossy."""
        a_ids = [e.ids for e in self.first.encode_batch_fast(words, add_special_tokens=False)]
        b_ids = self.second.encode([w[1:] for w in words], num_threads=1)
        whole = []
        for word, a, b in zip(words, a_ids, b_ids):
            text = word.encode()
            if text == b"".join(map(self.first_bytes.__getitem__, a)) == b"".join(map(self.second_bytes.__getitem__, b)):
                whole.append((word, a, b))
            else:
                self.lossy.add(word)
        if not whole:
            return
        words, a_ids, b_ids = zip(*whole)
        a, b = ([*chain.from_iterable(x)] for x in (a_ids, b_ids))
        a_end = np.cumsum([len(self.first_bytes[i]) for i in a])
        b_end = np.cumsum([len(self.second_bytes[i]) for i in b])
        end = np.union1d(a_end, b_end)  # between two ends lies one token of each: a link
        a_at, b_at = np.searchsorted(a_end, end), np.searchsorted(b_end, end)
        links = np.array(b, np.uint64)[b_at] << np.uint64(32) | np.array(a, np.uint64)[a_at]
        both = np.flatnonzero((a_end[a_at] == end) & (b_end[b_at] == end))
        a_text, b_text, groups, i, j = [*map(str, a)], [*map(str, b)], [], 0, 0
        for k, m in zip((a_at[both] + 1).tolist(), (b_at[both] + 1).tolist()):
            groups.append(f"{','.join(a_text[i:k])}|{','.join(b_text[j:m])}")
            i, j = k, m
        ends = a_end[np.cumsum([*map(len, a_ids)]) - 1]
        link_at, group_at = np.searchsorted(end, ends) + 1, np.searchsorted(end[both], ends) + 1
        i = j = 0
        for word, x, y, k, m in zip(words, a_ids, b_ids, link_at.tolist(), group_at.tolist()):
            self.number[word] = len(self.links)
            self.links.append(links[i:k].tobytes())
            self.groups.append(";".join(groups[j:m]))
            self.n_a.append(len(x))
            self.n_b.append(len(y))
            i, j = k, m

    @staticmethod
    def words(text: str) -> list[str]:
        """Space and text, cut where both tokenizers always cut."""
        text = " " + text
        return WORD_START.split(text) if LOOSE_SPACE.search(text) else [" " + w for w in text[1:].split(" ")]

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Tokens of the first and the second tokenizer, number and text of the groups, and links of each text."""
        split = [self.words(t) if t else [] for t in texts]
        distinct = set().union(*split)
        if len(self.number) + len(distinct) > REMEMBERED:
            self.forget()
        self.learn([w for w in distinct if w not in self.number and w not in self.lossy])
        for words in split:
            if not words or not self.lossy.isdisjoint(words):
                yield 0, 0, 0, "", b""
                continue
            at = [*map(self.number.__getitem__, words)]
            groups = ";".join(map(self.groups.__getitem__, at))
            n_a, n_b = sum(map(self.n_a.__getitem__, at)), sum(map(self.n_b.__getitem__, at))
            yield n_a, n_b, groups.count(";") + 1, groups, b"".join(map(self.links.__getitem__, at))


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


DOCUMENTS = pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links")] + [("groups_sha256", pa.string())]))
BLOCKS = pa.schema([("block", pa.int64()), ("radix", pa.int32()), ("data", pa.binary()), ("documents", DOCUMENTS)])
DDL = "block long, radix int, data binary, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string>>"


def _block(number: int, documents: list[dict], links: list[bytes], radices: int) -> pa.RecordBatch:
    """A row with the documents and their links (``radix`` -1), and the block's runs, one row each.

    A link is the place of its pair in the block's runs, taken one after another.
    """
    pairs, link, count = np.unique(np.frombuffer(b"".join(links), np.uint64), return_inverse=True, return_counts=True)
    radix = (pairs >> np.uint64(32)) % np.uint64(radices)
    order = np.argsort(radix, kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order), dtype=np.uint32)
    rows = [(number, -1, packed(place[link]), documents)]
    used, starts = np.unique(radix[order], return_index=True)
    for r, run in zip(used.tolist(), np.split(order, starts[1:])):
        rows.append((number, r, packed(np.concatenate([pairs[run], count[run].astype(np.uint64)])), None))
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), BLOCKS.types)], schema=BLOCKS)


def merge_runs(runs: Iterable[tuple[np.ndarray, np.ndarray]]) -> list[array]:
    """The total count of each pair of each run, negative if no pair of the same second id has a higher one.

    A run has its pairs in ascending order and their counts.
    """
    streams = [zip(pairs.tolist(), repeat(i), counts.tolist()) for i, (pairs, counts) in enumerate(runs)]
    back = [array("q") for _ in streams]
    merged = groupby(heapq.merge(*streams), key=itemgetter(0))
    for _, side in groupby(merged, key=lambda pair: pair[0] >> 32):
        totals = []
        for _, entries in side:
            entries = [*entries]
            totals.append((sum(n for _, _, n in entries), [i for _, i, _ in entries]))
        most = max(total for total, _ in totals)
        for total, holders in totals:
            for i in holders:
                back[i].append(-total if total == most else total)
    return back


def _count(runs: pa.Table) -> pa.Table:
    halves = (np.split(unpacked(x.as_py(), np.uint64), 2) for x in runs["data"])
    data = [packed(np.frombuffer(x, np.int64)) for x in merge_runs(halves)]
    return pa.table([runs["block"], runs["radix"], pa.array(data, pa.binary()), pa.nulls(len(data), DOCUMENTS)], schema=BLOCKS)


def _document_sums(block: pa.Table) -> pa.Table:
    """The documents of one block with the counts of their links."""
    rows = sorted(zip(*(block[c].to_pylist() for c in ("radix", "data"))), key=itemgetter(0))
    link = unpacked(rows[0][1], np.uint32)
    counts = np.concatenate([np.zeros(0, np.int64), *(unpacked(data, np.int64) for _, data in rows[1:])])[link]
    documents = pa.Table.from_struct_array(block["documents"].combine_chunks().flatten())
    ends = np.cumsum(documents["n_links"].to_numpy())
    sums = [np.diff(np.append(0, np.cumsum(x))[ends], prepend=0) for x in (counts < 0, np.abs(counts))]
    for name, values in zip(("n_best", "count_sum"), sums):
        documents = documents.append_column(name, pa.array(values, pa.int64()))
    return documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def alignment(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of every row of ``docs`` correspond.

    Returns doc_id, n_a and n_b (tokens of the byte-level and the piece
    tokenizer), n_groups, n_links, n_best (links whose count in the corpus is the
    highest of their piece id), count_sum (over links) and groups_sha256 of
    ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and texts that a tokenizer
    doesn't give back exactly, have zeros and an empty hash, and count nowhere.
    Repeated rows count again; an empty table gives an empty one.  Other columns
    are not read.
    """
    radices = min(max(RADICES[0], docs.rdd.getNumPartitions()), RADICES[1])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        documents, links, size = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                found = tokenizers.align([t or "" for t in some["text"].to_pylist()])
                for doc_id, (n_a, n_b, n_groups, groups, linked) in zip(some["doc_id"].to_pylist(), found):
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    documents.append({"doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": len(linked) // 8, "groups_sha256": digest})
                    links.append(linked)
                    size += len(linked) // 8
                    if size >= BLOCK_LINKS:
                        yield _block(number, documents, links, radices)
                        documents, links, size, number = [], [], 0, number + 1
        if documents:
            yield _block(number, documents, links, radices)

    stored = cut(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(blocks, DDL))
    counted = stored.where("radix >= 0").groupBy("radix").applyInArrow(_count, DDL)
    result = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return stored.where("radix < 0").union(counted).groupBy("block").applyInArrow(_document_sums, result)


def documents_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token correspondence over the whole documents table, with the tokenizers that TOKENIZER_DIR holds."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    return alignment(read(spark, folder, "documents"), *files)

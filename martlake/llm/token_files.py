"""Token ids as Arrow files of fixed-length sequences.

Documents are encoded in ascending order of their ids, an end id follows each,
and the stream of ids is cut into sequences of equal length.  Every file is an
Arrow IPC file with two fixed-size-list columns, ``ids`` and ``mask`` (false on
the padding of a file's last sequence), so sequence *n* lies at a computed place
of a memory-mapped file and is read without a copy.  An index (Parquet) says
where each document starts.

A file gets a new name in every attempt to write it, and only the index names
the files that count, so lost executors leave no half-written data in use.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlake.llm.tables import read
from martlake.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE = 2048
#: Sequences in one record batch of a file.
BATCH_SEQUENCES = 256
#: Pieces whose ids a worker remembers; those of one more batch may join them.
REMEMBERED = 400_000
#: Pieces that one call of the tokenizer's model gets as one text.
JOINED = 100
#: Pieces of a text that end where every tokenizer cuts: letters before an ASCII character that
#: is neither letter nor apostrophe, punctuation before a space, one line end before a letter, or
#: anything up to a single space that a visible character follows.
PIECE = re.compile(
    r" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[\x00-&(-@\[-`{-\x7F]|\Z)"
    r"| ?[.,;:!?]++(?= |\Z)"
    r"|(?: ?[.,;:!?]++)?\n(?=[A-Za-zÀ-ÖØ-öø-ÿ])"
    r"|(?s:.)[^ ]*+(?: (?!\S)[^ ]*+)*+"
)
#: Pieces that can be encoded in a row as they are, or with a line end before each.
SPACED, BARE = re.compile(r" \S+"), re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")


class PieceEncoder:
    """Encodes texts piece by piece, remembering the ids of pieces seen before.

    Byte-level BPE never joins what stands on both sides of the places where
    ``PIECE`` cuts, so the pieces can be encoded on their own.  Each piece has a
    number; the ids of all pieces lie in one array.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if "Ġ" in token or "Ċ" in token]] = True  # space, line end
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.first, self.size, self.batches = np.zeros(0, self.dtype), *np.zeros((3, 0), np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian numbers of ``dtype``."""
        if len(self.number) > REMEMBERED:
            self._forget()
        known, pieces = len(self.number), [PIECE.findall(t) for t in texts]
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(pieces)), np.int64)
        self._learn(list(islice(self.number, known, None)))
        self.batches += np.bincount(numbers, minlength=len(self.number)) > 0
        data = self._ids_of(numbers).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.size[numbers])])
        bounds = ends[np.cumsum([0, *map(len, pieces)])] * self.dtype.itemsize
        return [data[a:b] for a, b in pairwise(bounds.tolist())]

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        size = self.size[numbers]
        return self.ids[np.arange(size.sum()) + np.repeat(self.first[numbers] - np.cumsum(size) + size, size)]

    def _forget(self) -> None:
        """Keep the pieces that came in several batches, unless they are too many."""
        keep = self.batches > 1
        keep &= keep.sum() <= REMEMBERED // 2
        pieces = list(compress(self.number, keep))
        self.number = defaultdict(count(len(pieces)).__next__, zip(pieces, count()))
        self.ids, self.size = self._ids_of(np.flatnonzero(keep)), self.size[keep]
        self.first, self.batches = np.cumsum(self.size) - self.size, np.zeros(len(pieces), np.int64)

    def _learn(self, pieces: list[str]) -> None:
        spaced, bare, other = [], [], []
        for n, piece in enumerate(pieces):
            (spaced if SPACED.fullmatch(piece) else bare if BARE.fullmatch(piece) else other).append(n)
        texts = [[pieces[n] for n in group] for group in (spaced, bare, other)]
        found = [self._encode_row(texts[0], ""), self._encode_row(texts[1], "\n"), self._encode(texts[2])]
        ids, size = (np.concatenate(x) for x in zip(*found))
        place = np.argsort(np.array(spaced + bare + other, np.int64))
        self.first = np.concatenate([self.first, (len(self.ids) + np.cumsum(size) - size)[place]])
        self.ids, self.size = np.concatenate([self.ids, ids]), np.concatenate([self.size, size[place]])
        self.batches = np.concatenate([self.batches, np.zeros(len(size), np.int64)])

    def _encode_row(self, pieces: list[str], before: str) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, with many pieces in one text and ``before`` in front of each."""
        rows = [before + before.join(pieces[i : i + JOINED]) for i in range(0, len(pieces), JOINED)]
        ids, _ = self._encode(rows)
        starts = np.flatnonzero(self.opens[ids])
        if len(starts) != len(pieces):  # an added token took the space before it
            return self._encode(pieces)
        size = np.diff(starts, append=len(ids)) - len(before)
        return np.delete(ids, starts) if before else ids, size

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), self.dtype), np.array([len(x) for x in found], np.int64)


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_file)


def schema(dtype: np.dtype, sequence: int) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), sequence)), ("mask", pa.list_(pa.bool_(), sequence))])


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, sequence: int) -> None:
        self.dtype, self.sequence, self.waiting = dtype, sequence, bytearray()
        self.schema = schema(dtype, sequence)
        self.out = pa.ipc.new_file(sink, self.schema)

    def write(self, ids: bytes) -> None:
        self.waiting += ids
        size = self.sequence * BATCH_SEQUENCES * self.dtype.itemsize
        while len(self.waiting) >= size:
            self._batch(np.frombuffer(bytes(self.waiting[:size]), self.dtype), size // self.dtype.itemsize)
            del self.waiting[:size]

    def _batch(self, ids: np.ndarray, used: int) -> None:
        mask = np.arange(len(ids)) < used
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.sequence) for x in (ids, mask)]
        self.out.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        used = len(self.waiting) // self.dtype.itemsize
        if used:
            full = np.zeros(-(-used // self.sequence) * self.sequence, self.dtype)
            full[:used] = np.frombuffer(bytes(self.waiting), self.dtype)
            self._batch(full, used)
        self.out.close()


def _parts(docs: DataFrame) -> int:
    return max(docs.sparkSession.sparkContext.defaultParallelism, docs.rdd.getNumPartitions())


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, sequence: int = SEQUENCE) -> DataFrame:
    """Write the token files of ``docs`` and their index below ``folder``; return the index.

    The index has doc_id, part (files in order), file, at (ids before the
    document in its file) and n_tokens.  Null and empty texts have the end id
    only.  Rows without a doc_id come first; repeated rows are written again.
    An empty table gives an empty index.  ``folder`` is any URI that Spark and
    pyarrow.fs both reach.  Other columns are not read.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, writer, at = piece_encoder(tokenizer_file), TaskContext.get().partitionId(), None, 0
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            if writer is None and len(batch):
                store, path = fs.FileSystem.from_uri(folder)
                name = f"{part:06d}-{uuid.uuid4().hex}.arrow"
                store.create_dir(f"{path}/tokens")
                sink = store.open_output_stream(f"{path}/tokens/{name}")
                writer = SequenceWriter(sink, encoder.dtype, sequence)
            for start in range(0, len(batch), 256):
                some = batch.slice(start, 256)
                sizes = []
                for ids in encoder.encode([t or "" for t in some["text"].to_pylist()]):
                    writer.write(ids + end)
                    sizes.append(len(ids) // encoder.dtype.itemsize + 1)
                starts = at + np.cumsum(sizes) - sizes
                at += sum(sizes)
                same = [pa.array([x] * len(some)) for x in (part, name)]
                yield pa.RecordBatch.from_arrays([some["doc_id"], *same, pa.array(starts), pa.array(sizes)], ["doc_id", "part", "file", "at", "n_tokens"])
        if writer:
            writer.close()
            sink.close()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    placed = rows.repartitionByRange(_parts(docs), "doc_id").sortWithinPartitions("doc_id")
    placed.mapInArrow(write, "doc_id long, part long, file string, at long, n_tokens long").write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_tokens(source: pa.ipc.RecordBatchFileReader, at: int, count: int) -> np.ndarray:
    """Ids ``at`` to ``at + count`` of an open token file; a view unless they span batches."""
    sequence = source.schema.field("ids").type.list_size
    size, found = sequence * BATCH_SEQUENCES, []
    while count > 0:
        ids = source.get_batch(at // size)["ids"].flatten().to_numpy()
        found.append(ids[at % size : at % size + count])
        at, count = at + len(found[-1]), count - len(found[-1])
    return found[0] if len(found) == 1 else np.concatenate(found)


def read_back(index: DataFrame, folder: str) -> DataFrame:
    """One row per document from its file: doc_id, start (ids of all documents before it),
    n_tokens, and ids_crc32 over its ids as little-endian 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name = source = None
        for batch in batches:
            sums = []
            for file, at, count in zip(*(batch[c].to_pylist() for c in ("file", "at", "n_tokens"))):
                if file != name:
                    full = f"{path}/tokens/{file}"
                    opened = pa.memory_map(full) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(full)
                    name, source = file, pa.ipc.open_file(opened)
                sums.append(zlib.crc32(read_tokens(source, at, count).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    sizes = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    placed = index.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("at"))
    return placed.select("doc_id", "file", "at", "start", "n_tokens").mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def documents_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole documents table as token files and read them back."""
    target = new_work_dir(spark, "tokens")
    index = write_tokens(read(spark, folder, "documents"), target, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_back(index, target)

"""Spelling variants: rare words grouped under the common word they differ from by one character.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Near words agree on their beginning or on their end, so words are
dealt to shards by both.  A shard keeps a bit-sliced index: for every position
and letter, a bit set of the members that have this letter there.  A search walks
through its word once and updates the sets of members that match so far without
an error and with one; an extra or missing letter shifts the position at which
the index is read.  Each step works on all members at once.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.tables import cut, read

#: Characters and occurrences that a word needs.
SHORTEST, FEWEST = 6, 5
#: A form is at least so many times as frequent as its variant.
FORM_RATIO = 5
#: One in so many spellings per document loses a letter where a corpus is given misspellings to find.
MISSPELT = 199
#: Members that one index may hold.
SHARD = 20_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Runs of letters (A-Z lower-cased) in Latin-1, which has one byte for each of their characters.
LETTERS = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % SHORTEST)


def document_words(doc_id: int | None, text: str | None, misspelt: int = 0) -> Counter:
    """The long words of one text as Latin-1 bytes, and how often each occurs.

    With ``misspelt``, a word loses a letter everywhere in the document if that
    number divides the CRC-32 of ``<doc_id>:<word>``.
    """
    found = Counter(LETTERS.findall((text or "").encode("latin-1", "replace").lower()))
    if not misspelt:
        return found
    start = zlib.crc32(b"" if doc_id is None else b"%d:" % doc_id)
    changed = []
    for word in found:
        mark = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if mark % misspelt == 0:
            changed.append((word, mark % len(word)))
    moved = [(word[:at] + word[at + 1 :], found.pop(word)) for word, at in changed]
    for word, n in moved:
        if len(word) >= SHORTEST:
            found[word] += n
    return found


def word_counts(docs: DataFrame, misspelt: int = 0) -> DataFrame:
    """Every long word of the corpus with its number of occurrences, if that is ``FEWEST`` or more."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def taken() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in total], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(total.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                for word, n in document_words(doc_id, text.as_py(), misspelt).items():
                    total[word] += n
            if len(total) > COUNTED:
                yield taken()
                total.clear()
        yield taken()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


class PositionIndex:
    """Bit sets of words by the letter at each position, and by length."""

    def __init__(self, words: list[str]) -> None:
        self.at: dict[tuple[int, str], int] = defaultdict(int)
        self.length: dict[int, int] = defaultdict(int)
        slices: dict[tuple[int, str], list[int]] = defaultdict(list)
        lengths: dict[int, list[int]] = defaultdict(list)
        for i, word in enumerate(words):
            lengths[len(word)].append(i)
            for place in enumerate(word):
                slices[place].append(i)
        for sets, members in ((self.at, slices), (self.length, lengths)):
            for key, which in members.items():
                bits = bytearray(len(words) // 8 + 1)
                for i in which:
                    bits[i >> 3] |= 1 << (i & 7)
                sets[key] = int.from_bytes(bits, "little")
        self.all = (1 << len(words)) - 1

    def near(self, word: str) -> int:
        """The members that differ from ``word`` by exactly one character, as a bit set.

        After each letter, ``same`` are the members that match without an error,
        ``replaced``, ``longer`` and ``shorter`` those with one: another letter,
        one more than the word, or one less.
        """
        at, same, replaced, longer, shorter = self.at.get, self.all, 0, 0, 0
        for i, letter in enumerate(word):
            here, next_ = at((i, letter), 0), at((i + 1, letter), 0)
            longer = (longer | same) & next_
            shorter = shorter & at((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
            if not (same | replaced | longer | shorter):
                return 0
        n = len(word)
        length = self.length.get
        return replaced & length(n, 0) | (longer | same) & length(n + 1, 0) | shorter & length(n - 1, 0)


def members(bits: int) -> Iterator[int]:
    """The numbers in a bit set."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def _keys(word: Column) -> Column:
    """Shards of a word: for its own length and for the one below, half a word at its beginning and at its end.

    Words of equal length L, or of L and L + 1, that are near have the first half of
    L in common or the other half at their ends.
    """

    def key(short: Column) -> list[Column]:
        half = F.floor(short / 2).cast("int")
        return [F.concat_ws(":", short, F.lit("a"), F.substring(word, F.lit(1), half)), F.concat_ws(":", short, F.lit("z"), F.right(word, short - half))]

    return F.array(*key(F.length(word)), *key(F.length(word) - 1))


def _first_shared(a: str, b: str, tail: bool) -> bool:
    """Whether the shard at hand is the one that reports this pair; other shards may have both words too."""
    short = min(len(a), len(b))
    return not tail or a[: short // 2] != b[: short // 2]


def near_words(words: DataFrame, shard: int = SHARD) -> DataFrame:
    """Number of near words of each word that has any, and the most frequent one.

    ``words`` has distinct ``word`` and ``n``.  Returns word, n_near, best_n and best
    (ties: the smallest in code-point order).  A shard with more than ``shard``
    members is dealt again: each part is searched for each other part.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, group in zip(batch["key"].to_pylist(), batch["members"].to_pylist()):
                short, tail = int(key.split(":", 1)[0]), key.split(":", 2)[1] == "z"
                index = [(m["word"], m["n"]) for m in group if m["indexed"]]
                found = PositionIndex([w for w, _ in index])
                for word in (m["word"] for m in group if m["asks"]):
                    near = [index[i] for i in members(found.near(word))]
                    near = [(n, w) for w, n in near if min(len(w), len(word)) == short and _first_shared(w, word, tail)]
                    if near:
                        most = max(n for n, _ in near)
                        rows.append((word, len(near), most, min(w for n, w in near if n == most)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([],) * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                ["word", "n_near", "best_n", "best"],
            )

    keyed = words.select("word", "n", F.explode(_keys(F.col("word"))).alias("key"))
    crowded = keyed.groupBy("key").count().where(F.col("count") > shard)  # less than one key for each `shard` / 4 words
    parts = F.coalesce(F.ceil(F.col("count") / shard), F.lit(1)).cast("int")
    dealt = keyed.join(F.broadcast(crowded), "key", "left").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    # the part that asks and the part that is indexed; a word alone in its shard meets both roles in one row
    cells = dealt.select("key", "word", "n", "part", "parts", F.explode(others).alias("other"))
    asks = F.struct("word", "n", F.lit(True).alias("asks"), (F.col("part") == F.col("other")).alias("indexed"))
    indexed = F.struct("word", "n", F.lit(False).alias("asks"), F.lit(True).alias("indexed"))
    rows = cells.select("key", F.col("part").alias("a"), F.col("other").alias("b"), asks.alias("member")).union(
        cells.where("part != other").select("key", "other", "part", indexed))
    shards = rows.groupBy("key", "a", "b").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)
    found = shards.select("key", "members").mapInArrow(search, "word string, n_near long, best_n long, best string")
    lowest = F.min_by("best", F.struct((-F.col("best_n")).alias("n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.max("best_n").alias("best_n"), lowest.alias("best"))


def variants(docs: DataFrame, misspelt: int = 0) -> DataFrame:
    """Every long word of the corpus with the form that it is a variant of.

    ``misspelt`` puts misspellings in, see :func:`document_words`.  Returns word, form (its most frequent near word, if that is ``FORM_RATIO`` times
    as frequent, else null), root (the last word reached by following forms), n,
    n_near and form_n.  Null and empty texts have no words; a null doc_id is hashed
    as an empty text.  Repeated rows count again; an empty table gives an empty one.
    Other columns are not read.
    """
    words = cut(word_counts(docs, misspelt))
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("best_n") >= FORM_RATIO * F.col("n")
    formed = cut(near.select("word", F.when(is_form, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best_n")).alias("form_n")))
    # each step doubles the distance; forms get more frequent by FORM_RATIO, so chains are short
    ahead = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        step = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut(ahead.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return formed.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def documents_spelling(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants in the whole documents table, which is given misspellings to find."""
    return variants(read(spark, folder, "documents"), MISSPELT)

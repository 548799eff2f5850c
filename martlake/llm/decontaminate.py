"""Find benchmark passages in training text.

Benchmark items are cut into windows of ``WINDOW`` words (a shorter item is one
window).  Every document is scanned for all of its own windows of those
lengths; their hashes are looked up in the broadcast set of benchmark windows,
and a hit counts once its words are equal.  Everything runs in built-in
expressions.

Hashes of long windows are built from those of shorter ones, so a window costs
a few hash steps and no string.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.tables import ascii_lower, cut, keep_rows, read

WINDOW = 13
#: Everything that is no word character: ASCII other than digits and letters.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A document is contaminated if at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20
#: Benchmark windows that are broadcast at once (about 200 bytes each); more take several scans of the documents.
BROADCAST_WINDOWS = 500_000


def words(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    return F.filter(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NO_WORD), lambda w: w != "")


def with_window_hashes(df: DataFrame, lengths: list[int]) -> DataFrame:
    """Add ``hashes_<n>`` for each length: the hashes of all windows of n words of column ``w``.

    Pairs and fours of words are hashed once; a window combines the fours, the
    pair and the word that make it up.
    """

    def pairs(hashes: str, ahead: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, F.lit(ahead + 1), F.size(hashes)), lambda a, b: F.xxhash64(a, b))

    def windows(length: int) -> Column:
        spans = [4] * (length // 4) + [x for x in (2, 1) if length & x]
        rest = [(f"_span{x}", sum(spans[:i])) for i, x in enumerate(spans)][1:]
        first = F.slice(f"_span{spans[0]}", F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(0)))
        return F.transform(first, lambda h, i: F.xxhash64(F.lit(length), h, *[F.get(name, i + ahead) for name, ahead in rest]))

    df = df.withColumn("_span1", F.transform("w", lambda w: F.xxhash64(w)))
    df = df.withColumn("_span2", pairs("_span1", 1))
    df = df.withColumn("_span4", pairs("_span2", 2))
    return df.withColumns({f"hashes_{n}": windows(n) for n in lengths})


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``length``, ``gram`` (the words), ``items`` that hold it."""
    item = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    item = item.withColumn("length", F.least(F.size("w"), F.lit(WINDOW)))
    starts = item.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)))
    grams = starts.select("item_id", "length", F.array_join(F.slice("w", F.col("at"), F.col("length")), " ").alias("gram"))
    return grams.groupBy("length", "gram").agg(F.collect_set("item_id").alias("items"))


def _hashed_grams(grams: DataFrame, lengths: list[int]) -> DataFrame:
    hashed = with_window_hashes(grams.withColumn("w", F.split("gram", " ")), lengths)
    chosen = F.coalesce(*[F.when(F.col("length") == n, F.get(f"hashes_{n}", F.lit(0))) for n in lengths])
    return hashed.select("gram", "items", chosen.alias("gram_hash"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with what it shares with the benchmark.

    doc_id, n_words, n_hit (words inside any window), n_items, items_sha256 (of
    the ids, sorted as strings and joined by commas), contaminated, and ``spans``
    (first and last hit word of each run, counted from 0).  Null and blank texts
    have no words and are never contaminated.  An item without an id still hits
    words but is not among the items.  An empty benchmark hits nothing; an
    empty ``docs`` gives an empty result.  Other columns are not read.
    """
    grams = cut(benchmark_windows(benchmark))
    sizes = grams.groupBy("length").count().collect()  # WINDOW rows at most
    lengths = sorted(r["length"] for r in sizes) or [WINDOW]
    grams = cut(_hashed_grams(grams, lengths))
    scans = -(-sum(r["count"] for r in sizes) // BROADCAST_WINDOWS) or 1
    row = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("w"))
    row = with_window_hashes(row, lengths)
    # compared after the look-up, so that only rows with a known hash build their words
    equal = F.col("gram").isNotNull() & (F.array_join(F.slice("w", F.col("at") + 1, F.col("length")), " ") == F.col("gram"))
    hits = None
    for n, scan in product(lengths, range(scans)):
        each = row.select("row", "doc_id", "w", F.lit(n).alias("length"), F.posexplode_outer(f"hashes_{n}").alias("at", "hash"))
        some = F.broadcast(grams.where(F.pmod("gram_hash", F.lit(scans)) == scan))
        one = each.join(some, F.col("hash") == F.col("gram_hash"), "left").withColumn("hit", equal).where("hit or coalesce(at, 0) = 0")
        one = one.select("row", "doc_id", F.size("w").alias("n_words"), "at", "length", F.when(F.col("hit"), F.col("items")).alias("items"), "hit")
        hits = one if hits is None else hits.union(one)
    per_doc = hits.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.struct(F.col("at").alias("start"), (F.col("at") + F.col("length") - 1).alias("last"))))).alias("windows"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    spans = F.expr("""aggregate(windows, cast(array() as array<struct<start: int, last: int>>), (runs, w) ->
        if(size(runs) > 0 and w.start <= element_at(runs, -1).last + 1,
           concat(slice(runs, 1, size(runs) - 1), array(named_struct('start', element_at(runs, -1).start, 'last', greatest(element_at(runs, -1).last, w.last)))),
           concat(runs, array(w))))""")
    out = per_doc.withColumn("spans", spans)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["start"] + 1)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return out.select(
        "doc_id", F.col("n_words").cast("long"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), "spans",
    ).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
        ((F.col("n_hit") > 0) & (F.col("n_hit") * CONTAMINATED_ONE_IN >= F.col("n_words"))).alias("contaminated"), "spans",
    )


def documents_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of the whole documents table by the whole benchmark table."""
    return contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that the benchmark contaminates."""
    found = contamination(docs, read(spark, folder, "benchmark"))
    return keep_rows(docs, found.where("contaminated"), "left_anti")

"""File sizing, text folding, itemsets and sampling on small made-up inputs."""

import itertools
import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake.functions.text import canonical_text, canonical_text_py
from martlake.functions.width import row_width
from martlake.operators import itemsets, layout
from martlake.plans import jobs


@pytest.mark.parametrize("fraction,files", [(0, 1), (0.5, 1), (1.9, 1), (2.0, 2)])
def test_file_count_rounds_down(fraction, files):
    target = 1000
    assert layout.file_count(int(fraction * target), target) == files


def test_row_width_counts_bytes_and_fixed_widths(spark):
    df = spark.createDataFrame([("é", 1, None), (None, None, 2.0)], "s string, n bigint, d double")
    assert [r[0] for r in df.select(row_width(df)).collect()] == [2 + 8, 8]


def test_sized_write_spreads_rows_evenly(spark, scratch):
    df = spark.range(1000).select(F.col("id"), F.lit("x" * 100).alias("pad"))
    n = jobs.write_sized(df, f"{scratch}/out", target_bytes=20_000)
    back = spark.read.parquet(f"{scratch}/out")
    per_file = Counter(r[0] for r in back.select(F.input_file_name()).collect())
    assert n == len(per_file) == (1000 * (8 + 100)) // 20_000
    assert sum(per_file.values()) == 1000
    assert max(per_file.values()) - min(per_file.values()) <= 1


def test_canonical_text_laws(spark):
    raw = ["  São  Paulo ", "SÃO PAULO", "são paulo", "Rio\tde  Janeiro", None]
    df = spark.createDataFrame([(v,) for v in raw], "c string")
    folded = [r[0] for r in df.select(canonical_text("c")).collect()]
    assert folded[:3] == ["são paulo"] * 3
    assert folded[3] == "rio de janeiro" and folded[4] is None
    assert all(canonical_text_py(v) == v for v in folded if v is not None)
    assert all(unicodedata.is_normalized("NFC", v) for v in folded if v is not None)


def test_frequent_sets_match_brute_force(spark):
    baskets = [["a", "b", "c"], ["a", "b"], ["a", "b", "c", "d"], ["b", "c"], ["a", "c", "d"], ["d"], ["a", "b", "c"]]
    df = spark.createDataFrame([(str(i), b) for i, b in enumerate(baskets)], "order_id string, products array<string>")
    got = {(tuple(r["products"]), r["n_orders"]) for r in itemsets.frequent_sets(df, 3, len(baskets)).collect()}
    counts = Counter(c for b in baskets for k in range(2, len(b) + 1) for c in itertools.combinations(sorted(b), k))
    assert got == {(c, n) for c, n in counts.items() if n >= 3}


def test_support_threshold():
    assert itemsets.support_threshold(100) == 3
    assert itemsets.support_threshold(100_001) == math.ceil(0.0001 * 100_001)


def test_all_white_space_folds_alike(spark):
    labels = ["\u00a0São\u2003 Paulo\u3000", "a\x1fb\u0085", "\u2028 \t", "a\u200bb"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(labels)], "i int, c string")
    assert [r[0] for r in df.orderBy("i").select(canonical_text("c")).collect()] == [canonical_text_py(v) for v in labels]

"""Rows that operators must cope with, made up for the tests."""

LONG = "one two three four five six seven eight nine ten " * 3000
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog and runs far away into the deep green wood today", "x"),
    (2, None, None),
    (3, "", "x"),
    (4, " \n\t ", "x"),
    (5, LONG, "y"),
    (6, LONG + "end", "y"),
    (7, "The quick brown fox jumps over the lazy dog and runs far away into the deep green wood today", None),
    (8, "Über naïve Größe – 日本語 𝒳   ok", "z"),
    (9, "aaaa" * 60, "z"),
    (9, "aaaa" * 60, "z"),
    (None, "The quick brown fox jumps over the lazy dog and runs far away into the deep green wood today", "z"),
]
SCHEMA = "doc_id long, text string, label string, _id long, row long, mark long, chunk long, value string, hit boolean"


def odd_docs(spark, rows=ROWS):
    """The rows with columns whose names the operators use for their own."""
    return spark.createDataFrame([(*r, 0, 0, 0, 0, "v", True) for r in rows], SCHEMA)

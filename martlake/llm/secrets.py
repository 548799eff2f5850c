"""Secrets in text: long tokens and assigned values, with false positives removed by a random forest.

Any run of ``SHORTEST`` or more token characters is a candidate, and so is every
value assigned to a name, whatever its length and characters.  Most are
ordinary words, numbers or names, so a random forest judges each by its
length, its changes between letters, capitals and digits, how much of it is
made of the corpus's common letter triples (its dictionary coverage), the name
or path that it is assigned to, and the words around it.

The forest learns from labelled findings.  :func:`rule_labelled` supplies them
from the candidates themselves: published credential formats and values
assigned to a credential's name are secrets, plain words and plain numbers are
not, and all others stay unlabelled.  Everything runs in built-in expressions
and Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.tables import ascii_lower, cut, read

SHORTEST = 16
#: Where a candidate starts, and the candidate itself.
TOKEN = (r"(?<![A-Za-z0-9+/_-])", rf"[A-Za-z0-9+/_-]{{{SHORTEST},}}+")
#: A value in quotes ends with them, any other at a space or quote or where a list names its next value, without closing punctuation.
ASSIGNED = (
    r"""(?<=[=:"'\s])(?=[^\s"'])(?<=[A-Za-z0-9_./-]["']?\s{0,2}[=:]\s{0,2}["']?)(?<![=:](?=[=:]))""",
    r"""(?:(?<=")(?:\\.|[^"\\\n])++(?=")|(?<=')(?:\\.|[^'\\\n])++(?=')"""
    r"""|[^\s"'&,;.)\]}]*+(?:[&,;.)\]}]++(?!(?<=[&,;])[A-Za-z0-9_.-]++[=:])[^\s"'&,;.)\]}]++)*+)""",
)
#: The name that a value is assigned to, at the end of the text before it.
PATH = r"""(?<![A-Za-z0-9_./-])([A-Za-z0-9_./-]++)["']?\s{0,2}[=:]\s{0,2}["']?$"""
CONTEXT_CHARS = 48
#: Public formats of access keys: AWS, GitHub, Slack, Google.
KNOWN_FORMAT = r"^((AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[baprs]-[A-Za-z0-9-]+|AIza[0-9A-Za-z_-]{35})$"
CREDENTIAL_NAME = r"(pass(word|wd|phrase)?|secret|token|api_?key|auth|credential|private)"
#: A letter triple is common if it is seen at least so often among a million.
COMMON_PER_MILLION = 20
#: Labelled values per class that the forest is fitted on at most.
TRAINING_ROWS = 5_000
FEATURES = ["length", "transitions", "digits", "capitals", "coverage", "assigned", "credential_path", "path_depth", "credential_nearby", "prose_nearby"]
REDACTED = "[SECRET]"
#: Lengths are added up in blocks of so many.
BLOCK = 128


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _totals_before(lengths: Column) -> Column:
    """The sum of all earlier lengths, for each; blocks keep the work in proportion to their number."""
    total = lambda block, n: F.aggregate(F.slice(lengths, block * BLOCK + 1, n), F.lit(0), lambda a, b: a + b)
    blocks = F.sequence(F.lit(0), (F.size(lengths) / BLOCK).cast("int"))
    starts = F.aggregate(blocks, F.array(F.lit(0)), lambda done, i: F.concat(done, F.array(F.element_at(done, -1) + total(i, F.lit(BLOCK)))))
    return _bound(starts, lambda starts: F.transform(lengths, lambda _, i: F.get(starts, (i / BLOCK).cast("int")) + total((i / BLOCK).cast("int"), i % BLOCK)))


def _occurrences(start: str, value: str) -> Column:
    """Every candidate of ``text`` with its place, the name before it and the text around it.

    The text is cut where candidates start, and each is read with the characters
    after it; none copies the rest of the text, so long texts take no longer per
    character than short ones.
    """
    n = CONTEXT_CHARS
    padded = F.concat(F.lit("\n"), "text", F.lit("\n" * n))
    pattern = F.lit(rf"{start}(?=({value}[\s\S]{{{n}}}))")
    read = lambda pieces: F.struct(
        _bound(F.transform(pieces, F.length), _totals_before).alias("at"),
        F.transform(pieces, lambda piece: F.substring(piece, -n, n)).alias("ends"),
        F.transform(pieces, lambda piece: F.when(F.substring(piece, -4, 4).rlike("[=:]"), F.regexp_extract(piece, PATH, 1)).otherwise("")).alias("paths"),
    )
    values = lambda read: F.when(F.size(read["at"]) > 1, F.regexp_extract_all(padded, pattern, F.lit(1)))
    return _bound(_bound(F.split(padded, pattern, -1), read), lambda read: F.transform(F.coalesce(values(read), F.array().cast("array<string>")), lambda found, i: F.struct(
        F.substring(found, F.lit(1), F.length(found) - n).alias("value"),
        F.get(read["at"], i + 1).cast("long").alias("at"),
        F.get(read["paths"], i).alias("path"),
        F.btrim(F.substring(F.array_join(F.slice(read["ends"], F.greatest(F.lit(1), i + 2 - n), F.least(i + 1, F.lit(n))), ""), -n, n), F.lit("\n")).alias("before"),
        F.btrim(F.substring(found, -n, n), F.lit("\n")).alias("after"),
    )))


def candidates(docs: DataFrame) -> DataFrame:
    """Every occurrence of a candidate with the text before and after it; ``row`` tells repeated documents apart.

    An assigned value that is a long token too is found as both.
    """
    found = F.concat(_occurrences(*TOKEN), _occurrences(*ASSIGNED))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found"))
    return rows.select("row", "doc_id", F.explode("found").alias("x")).select("row", "doc_id", "x.*").where("value != ''")


def _triples(text: Column) -> Column:
    """The places in the alphabet's list of letter triples of all triples in ``text``."""
    letter = lambda t, i: F.ascii(F.substring(t, i, 1)) - ord("a")
    found = F.regexp_extract_all(ascii_lower(text), F.lit("(?=([a-z]{3}))"), F.lit(1))
    return F.transform(found, lambda t: (letter(t, 1) * 26 + letter(t, 2)) * 26 + letter(t, 3))


def common_triples(found: DataFrame) -> DataFrame:
    """One row: for each of the 26^3 letter triples, whether it is common in the words around the candidates."""
    counts = found.select(F.explode(_triples(F.concat("before", F.lit(" "), "after"))).alias("id")).groupBy("id").count()
    listed = found.sparkSession.range(26**3).join(counts, "id", "left").select("id", F.coalesce("count", F.lit(0)).alias("n"))
    both = listed.agg(F.greatest(F.sum("n"), F.lit(1)).alias("all"), F.sort_array(F.collect_list(F.struct("id", "n"))).alias("counts"))
    return both.select(F.transform("counts", lambda x: x["n"] * 1e6 >= F.col("all") * COMMON_PER_MILLION).alias("common"))


def features(found: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns to candidates."""
    common = cut(common_triples(found))
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "b"), "[0-9]+", "c")
    near = ascii_lower(F.concat("before", F.lit(" "), "after"))
    share = lambda pattern: F.length(F.regexp_replace("value", pattern, "")) / F.length("value")
    n_common = F.size(F.filter(_triples(F.col("value")), lambda t: F.get("common", t)))
    return found.crossJoin(F.broadcast(common)).withColumns({
        "length": F.length("value").cast("double"),
        "transitions": (F.length(kinds) - 1) / F.length("value"),
        "digits": share("[^0-9]"),
        "capitals": share("[^A-Z]"),
        "coverage": n_common / F.length("value"),
        "assigned": (F.col("path") != "").cast("double"),
        "credential_path": ascii_lower(F.col("path")).rlike(CREDENTIAL_NAME).cast("double"),
        "path_depth": F.size(F.split("path", "[./]")).cast("double"),
        "credential_nearby": near.rlike(CREDENTIAL_NAME).cast("double"),
        "prose_nearby": F.length(F.regexp_replace(near, "[^a-z ]", "")) / (F.length(near) + 1),
    }).drop("common")


def rule_labelled(found: DataFrame) -> DataFrame:
    """Candidates whose kind is beyond doubt, with ``is_secret`` 1 or 0."""
    short_number = (F.col("digits") == 1) & (F.col("length") < SHORTEST)  # may be a count of tokens
    named = (F.col("credential_path") == 1) & (F.col("digits") > 0) & ~short_number
    plain = F.col("value").rlike("^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$") & (F.col("credential_path") == 0)
    label = F.when(F.col("value").rlike(KNOWN_FORMAT) | named, 1).when(plain, 0)
    return found.withColumn("is_secret", label).where("is_secret is not null")


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """A forest over ``FEATURES`` fitted on at most ``rows`` values of each class, or None if one class is missing.

    A value counts once, however often it is found, with the features of one of its findings.
    """
    one = labelled.groupBy("is_secret", "value").agg(F.min_by(F.struct(*FEATURES), F.xxhash64(*FEATURES)).alias("one"))
    picked = [cut(one.where(F.col("is_secret") == k).orderBy(F.xxhash64("value"), "value").limit(rows).select("is_secret", "one.*")) for k in (0, 1)]
    if any(p.isEmpty() for p in picked):
        return None
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=20, maxDepth=6, seed=7).fit(vectors.transform(picked[0].union(picked[1])))
    return PipelineModel([vectors, forest])


def secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Confirmed secrets of each document: doc_id, value, at (from 1), path, score.

    ``labelled`` are findings with ``FEATURES`` and ``is_secret``; without them
    :func:`rule_labelled` labels the candidates.  If a class has no example, the
    rules alone decide.  Null, empty and blank texts hold no secrets; a value
    that stands in a text more than once is one finding, where it looks most
    like a secret.  Repeated documents
    give repeated findings, an empty table none.  Other columns are not read.
    """
    found = cut(features(cut(candidates(docs.select("doc_id", F.col("text").cast("string"))))))
    sure = rule_labelled(found)
    model = train(sure if labelled is None else labelled)
    if model is None:
        scored = sure.where("is_secret = 1").withColumn("score", F.lit(1.0))
    else:
        scored = model.transform(found).withColumn("score", vector_to_array("probability")[1]).where("score >= 0.5")
    surest = F.max(F.struct("score", "credential_path", (-F.col("at")).alias("at"), "path", "doc_id")).alias("best")
    best = scored.groupBy("row", "value").agg(surest)
    return best.select("best.doc_id", "value", (-F.col("best.at")).alias("at"), "best.path", F.round("best.score", 4).alias("score"))


def documents_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole documents table."""
    return secrets(read(spark, folder, "documents"))


def _redacted(text: Column, value: Column) -> Column:
    """``text`` without ``value``; a short one may also be part of other words, which stay."""
    literal = F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![A-Za-z0-9])"))
    return F.when(F.length(value) < SHORTEST, F.regexp_replace(text, literal, F.lit(REDACTED))).otherwise(F.replace(text, value, F.lit(REDACTED)))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with every confirmed secret replaced by a mark; no document is dropped.

    Texts are told apart by their SHA-256, so rows without a doc_id and repeated
    rows are redacted like any other.  Null texts stay null; an empty table gives an
    empty one.
    """
    digest = F.sha2(docs["text"], 256)
    found = cut(secrets(docs.select(digest.alias("doc_id"), "text")).select("doc_id", "value").distinct())
    held = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False).alias("found"))
    touched = docs.join(held, digest == held["doc_id"])
    text = F.aggregate(held["found"], docs["text"], lambda t, s: _redacted(t, s["value"]))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    changed = touched.select(*[new[c].alias(c) if c in new else docs[c] for c in docs.columns])
    return docs.join(held, digest == held["doc_id"], "left_anti").unionByName(changed)

"""Personal data in text: fixed formats, and identifiers learned from their context.

E-mail addresses, IP addresses, card and phone numbers in their usual format are
found directly.  They are also the seeds for finding others: the words before
known identifiers become lexical patterns, a pattern is trusted if what it
introduces is mostly known to be of one kind, and everything that trusted
patterns introduce becomes known in turn.  Patterns and values form a graph
whose scores Spark brings up to date until no new value appears.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.tables import cut, read

KINDS = ("email", "ip", "card", "phone")
#: Characters before the at sign of an address, and what follows it.
LOCAL = ascii_letters + digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
#: What may be an identifier in an unusual format: runs of words that all hold a digit or an at sign.
MENTION = re.compile(r"(?<![^\s,;:\"'()])[^\s,;:\"'()]*[0-9@](?:[^\s,;:\"']*[^\s,;:.\"'()])?(?:[ ]\(?[0-9][^\s,;:\"']*[0-9])*")
#: Digits that a mention needs if it has no at sign.
MENTION_DIGITS = 6
#: The two words before a mention, or the only one on its line.
CONTEXT = re.compile(r"(?:(\S+)[ \t]+|^[ \t]*)(\S+)\s*\Z", re.MULTILINE)
#: Stands for the missing word of a pattern that starts its line.
LINE_START = "^"
#: A pattern must introduce so many different known identifiers, and this share of all it introduces.
PATTERN_VALUES, PATTERN_SHARE = 3, 0.8


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (2 * int(d) for d in number[-2::-2])
    return (sum(int(d) for d in number[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every e-mail address, found from its at sign so that long words are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, domain = free + len(text[free:at].rstrip(LOCAL)), DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield start, domain.end()
        free = domain.end() if start < at and domain else at + 1
        at = text.find("@", free)


def is_ip(text: str) -> bool:
    return all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in text.split(".")))


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of every identifier in a usual format."""
    found = [(start, 0, end) for start, end in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if is_ip(m[0])]
        for m in CARD.finditer(text):
            number = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(number) <= 19 and passes_luhn(number):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def mentions(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str, int]]:
    """Start, end, value, the two words before, and kind (-1: unknown) of possible identifiers."""
    spans = [(a, b, kind) for a, kind, b in base]
    taken = sorted((a, b) for a, b, _ in spans)
    if DIGIT.search(text) or "@" in text:
        for m in MENTION.finditer(text):
            free = all(b <= m.start() or a >= m.end() for a, b in taken)
            if free and ("@" in m[0] or len(DIGIT.findall(m[0])) >= MENTION_DIGITS):
                spans.append((m.start(), m.end(), -1))
    out = []
    for a, b, kind in spans:
        before = CONTEXT.search(text, max(0, a - 80), a)
        out.append((a, b, text[a:b].lower(), " ".join(before.groups(LINE_START)).lower() if before else "", kind))
    return out


SPAN = "array<struct<start: int, kind: int, end: int>>"
MENTIONS = "array<struct<start: int, end: int, value: string, pattern: string, kind: int>>"


def _scanned(docs: DataFrame) -> DataFrame:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    mention = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("pattern", pa.string()), ("kind", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, seen = [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                found = fixed_formats(text)
                base.append([dict(zip(("start", "kind", "end"), x)) for x in found])
                seen.append([dict(zip(("start", "end", "value", "pattern", "kind"), x)) for x in mentions(text, found)])
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(base, span), pa.array(seen, mention)], ["row", "doc_id", "base", "mentions"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(scan, f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {SPAN}, mentions {MENTIONS}")


def learn(seen: DataFrame) -> DataFrame:
    """Values that trusted patterns introduce, with their kind.

    ``seen`` has value, pattern and kind (-1 where it isn't known).  Values that
    patterns of two kinds claim go to the kind with more patterns.
    """
    graph = cut(seen.where("pattern != ''").groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    known = graph.where("kind >= 0").groupBy("value").agg(F.max("kind").alias("known"))
    learned = known.limit(0)
    while True:
        marked = graph.join(known.union(learned), "value", "left")
        total = marked.groupBy("pattern").agg(F.count("*").alias("all"), *[F.count_if(F.col("known") == k).alias(f"k{k}") for k in range(len(KINDS))])
        most = F.greatest(*[f"k{k}" for k in range(len(KINDS))])
        kind = F.coalesce(*[F.when(F.col(f"k{k}") == most, k) for k in range(len(KINDS))])
        trusted = total.where((most >= PATTERN_VALUES) & (most >= F.col("all") * PATTERN_SHARE)).select("pattern", kind.alias("claimed"))
        claims = marked.where("known is null").join(trusted, "pattern").groupBy("value", "claimed").count()
        new = cut(claims.groupBy("value").agg(F.max(F.struct("count", (-F.col("claimed")).alias("kind"))).alias("best")).select("value", (-F.col("best.kind")).alias("known")))
        if new.isEmpty():
            return learned
        learned = cut(learned.union(new))


def _joined(spans: Column) -> Column:
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs``.

    Returns doc_id, n_email, n_ip, n_card, n_phone and base_sha256 for the usual
    formats, and ``spans`` with all finds, learned ones included, as
    ``kind:start:end`` in characters.  Null texts count as empty.  Repeated rows
    give repeated results, an empty table an empty one.  Other columns are not
    read.
    """
    scanned = cut(_scanned(docs))
    each = scanned.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    learned = learn(each.select("value", "pattern", "kind"))
    new = each.where("kind < 0").join(learned, "value").groupBy(F.col("row").alias("at")).agg(
        F.collect_set(F.struct("start", F.col("known").cast("int").alias("kind"), "end")).alias("more"))
    every = F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(SPAN))))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return scanned.join(new, F.col("row") == F.col("at"), "left").select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(every).alias("spans"))


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole documents table."""
    return personal_data(read(spark, folder, "documents"))

"""Operators that count over the whole corpus, against brute-force versions."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martlake.llm import alignment, languages, spelling
from tests.llm.odd import ROWS, odd_docs


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text", "lang")


@pytest.fixture(scope="module")
def tokenizer_files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_TOKENIZER, alignment.PIECE_TOKENIZER)]


def aligned(rows, files):
    """The same results from whole texts, token by token."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    links, out = [], []
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        a_ids, a_bytes = (a.ids, [bytes(map(letters.__getitem__, t)) for t in a.tokens]) if text else ([], [])
        b = second.encode(text) if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            links.append([])
            out.append([doc_id, 0, 0, 0, 0, ""])
            continue
        linked, groups, i, j, x, y, g, h = [], [], 0, 0, 0, 0, 0, 0
        while i < len(a_bytes):
            linked.append((a_ids[i], b[j]))
            x_end, y_end = x + len(a_bytes[i]), y + len(b_bytes[j])
            if x_end <= y_end:
                i, x = i + 1, x_end
            if y_end <= x_end:
                j, y = j + 1, y_end
            if x == y:
                groups.append(",".join(map(str, a_ids[g:i])) + "|" + ",".join(map(str, b[h:j])))
                g, h = i, j
        links.append(linked)
        out.append([doc_id, len(a_ids), len(b), len(groups), len(linked), hashlib.sha256(";".join(groups).encode()).hexdigest()])
    count = Counter(x for linked in links for x in linked)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return sorted(((*r[:5], sum(count[x] == most[x[1]] for x in linked), sum(count[x] for x in linked), r[5]) for r, linked in zip(out, links)), key=str)


@pytest.mark.parametrize("block_links", [50, alignment.BLOCK_LINKS])
def test_token_alignment(spark, documents, tokenizer_files, monkeypatch, block_links):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
    cases = ["a  b \n c ", " ", "  x", "x  ", "\n", "\x1c y", "a \x1cb", "don't <|endoftext|> <s> 's\t x", "Größe 日本語 𝒳", "a▁b", "▁", "a b 　 c", "\x00 a", "é é"]
    odd = spark.createDataFrame([*enumerate(cases), *[r[:2] for r in ROWS]], "doc_id long, text string")
    for docs in (odd, odd_docs(spark), documents.repartition(3)):
        found = alignment.alignment(docs, *tokenizer_files).collect()
        assert sorted(map(tuple, found), key=str) == aligned([r[:2] for r in docs.select("doc_id", "text").collect()], tokenizer_files)
    assert alignment.alignment(documents.limit(0), *tokenizer_files).count() == 0


def distance_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_of_every_kind(spark):
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice([*"abé"], n)) for n in rng.integers(6, 10, 500)} | {"aaaaaa", "aaaaaaa", "aaaaaaaa"}
    counts = {w: int(rng.integers(5, 9)) for w in words}
    near = {w: [v for v in words if distance_one(v, w)] for w in words}
    expected = {w: (len(v), -min((-counts[x], x) for x in v)[0], min((-counts[x], x) for x in v)[1]) for w, v in near.items() if v}
    table = spark.createDataFrame([*counts.items()], "word string, n long")
    for shard in (7, spelling.SHARD):
        assert {r["word"]: tuple(r)[1:] for r in spelling.near_words(table, shard).collect()} == expected


def spelled(rows, misspelt):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            mark = zlib.crc32(f"{'' if doc_id is None else f'{doc_id}:'}{run}".encode())
            if misspelt and mark % misspelt == 0:
                run = run[: mark % len(run)] + run[mark % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, near = {}, {w: [v for v in counts if abs(len(v) - len(w)) < 2 and distance_one(v, w)] for w in counts}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_spelling_variants(spark, documents):
    made_up = ["receive " * 130 + "recieve recive " * 25 + "recve  reive " * 5 + "recve", "ÀÉÎõü× " * 5 + "Wörter WÖRTER wörter wÖrter " * 5]
    odd = spark.createDataFrame([*enumerate(made_up), *[r[:2] for r in ROWS]], "doc_id long, text string")
    for docs in (odd, odd_docs(spark), documents):
        rows = [r[:2] for r in docs.select("doc_id", "text").collect()]
        for misspelt in (0, 5, spelling.MISSPELT):
            found = spelling.variants(docs, misspelt).collect()
            assert len(found) == len(set(found)) and {tuple(r) for r in found} == spelled(rows, misspelt)
    assert spelling.variants(documents.limit(0)).count() == 0


def test_languages_of_unseen_documents(spark, documents):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    known = languages.prototypes(docs.where(~languages.held_out()))
    found = {r["doc_id"]: r for r in languages.languages(docs, known).collect()}
    unseen = docs.where(languages.held_out()).where("lang is not null").select("doc_id", "lang").collect()
    assert sum(found[r["doc_id"]]["lang_pred"] == r["lang"] for r in unseen) >= 0.95 * len(unseen)
    odd = languages.languages(odd_docs(spark).union(odd_docs(spark, [(20, "12 34 !?", "x")])), known).collect()
    assert len(odd) == len(ROWS) + 1 and {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {2, 3, 4, 20}
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0 or r["lang_pred"] == "und" or r["doc_id"] == 9) for r in odd)
    nothing = languages.prototypes(docs.limit(0))
    assert nothing == {} and {r["lang_pred"] for r in languages.languages(documents, nothing).collect()} == {"und"}
    assert languages.languages(docs.limit(0), known).count() == 0


def test_ngrams_ignore_case_digits_and_spacing():
    same = [languages.ngrams(t) for t in ("Ab, c", "ab 12\n\tC!")]
    assert all((x == y).all() for x, y in zip(*same)) and len(same[0][0]) == 4
    vectors = languages.Profiles(4096, 3)
    a, b, c = vectors.bundle(["abcabcabc", "abcabcabc " * 50, "xyzxyzxyz"])
    cosine = lambda x, y: x @ y / np.linalg.norm(x) / np.linalg.norm(y)
    assert cosine(a, b) > 0.9 and abs(cosine(a, c)) < 0.1

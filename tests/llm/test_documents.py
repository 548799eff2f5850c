"""Operators on documents against brute-force versions."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import AddedToken, Tokenizer

from martlake.llm import decontaminate, personal_data, repeats, simhash, suffixes, token_files
from tests.llm.odd import ROWS, odd_docs


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text")


def by_id(rows):
    return {r["doc_id"]: tuple(r) for r in rows}


def test_suffixes_are_sorted_and_grouped():
    rng = np.random.default_rng(3)
    for letters in (1, 2, 3, 200):
        text = np.concatenate([rng.integers(0, letters, 500).astype(np.uint8), np.zeros(300, np.uint8)])
        starts = rng.choice(700, 400, replace=False)
        order, group = suffixes.sort_suffixes(text, starts, 50)
        found = [text[s : s + 50].tobytes() for s in starts[order]]
        assert found == sorted(found)
        assert [a == b for a, b in zip(found, found[1:])] == (group[1:] == group[:-1]).tolist()


def without_repeats(rows, length=50):
    rows, first, out = [(d, (t or "").encode()) for d, t in rows], {}, []
    order = lambda d: float("inf") if d is None else d
    for d, text in rows:
        for i in range(len(text) - length + 1):
            first[text[i : i + length]] = min(order(d), first.get(text[i : i + length], float("inf")))
    for d, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < order(d):
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        out.append((d, len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("chunk_bytes", [1 << 24, 20_000])
def test_repeated_passages(spark, documents, monkeypatch, chunk_bytes):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    for docs, rows in ((odd_docs(spark), [r[:2] for r in ROWS]), (documents, [tuple(r) for r in documents.collect()])):
        found = repeats.remove_repeats(docs).collect()
        assert sorted((tuple(r)[:5] for r in found), key=str) == without_repeats(rows)
        assert all(hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in found)
    assert repeats.remove_repeats(documents.limit(0)).count() == 0


def contaminated(docs, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    grams, out = {}, []
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1) if n else ():
            grams.setdefault(tuple(w[i : i + n]), set()).add(item)
    for d, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in grams:
                    hit |= {*range(i, i + n)}
                    found |= grams[tuple(w[i : i + n])] - {None}
        names = ",".join(sorted(map(str, found)))
        out.append((d, len(w), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


def test_contamination(spark, documents, monkeypatch):
    items = [(1, "fox JUMPS over"), (2, None), (3, ""), (None, "lazy dog"), (4, ROWS[0][1]), (4, ROWS[0][1]), (5, "日本語"), (6, "seven eight nine ten one two three four five six seven eight nine ten")]
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, gram string")
    real = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/benchmark.parquet")
    for limit in (6, decontaminate.BROADCAST_WINDOWS):
        monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", limit)
        found = decontaminate.contamination(odd_docs(spark), benchmark).collect()
        assert sorted((tuple(r)[:6] for r in found), key=str) == contaminated([r[:2] for r in ROWS], items)
    found = decontaminate.contamination(documents, real).collect()
    assert sorted((tuple(r)[:6] for r in found), key=str) == contaminated(documents.collect(), [(r["item_id"], r["text"]) for r in real.collect()])
    assert not any(r["n_hit"] for r in decontaminate.contamination(odd_docs(spark), benchmark.limit(0)).collect())
    assert decontaminate.contamination(documents.limit(0), benchmark).count() == 0


def simhash_groups(rows):
    marks = [(d, simhash.fingerprint(t)) for d, t in rows]
    group = {m: m for _, m in marks}

    def root(m):
        return m if group[m] == m else root(group[m])

    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= simhash.RADIUS:
                group[root(a)] = root(b)
    least = {}
    for d, m in marks:
        if d is not None:
            least[root(m)] = min(d, least.get(root(m), d))
    return sorted(((d, f"{m:016x}", least.get(root(m))) for d, m in marks), key=str)


def test_simhash_groups(spark, documents):
    assert sorted(map(tuple, simhash.near_duplicates(odd_docs(spark)).collect()), key=str) == simhash_groups([r[:2] for r in ROWS])
    assert sorted(map(tuple, simhash.near_duplicates(documents).collect()), key=str) == simhash_groups(documents.collect())
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


def test_crowded_tree_shards_are_dealt_again(spark):
    rng = np.random.default_rng(5)
    base = int(rng.integers(1 << 62))
    marks = sorted({base ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 63, (150, 3))})
    links = simhash.fingerprint_links(spark.createDataFrame([(m, i) for i, m in enumerate(marks)], "mark long, vertex long"), tree_size=4)
    from martlake.llm.components import components

    found = {r["vertex"]: r["component"] for r in components(links).collect()}
    rows = {i: i for i in range(len(marks))}
    for _ in rows:
        rows = {i: min(rows[j] for j in rows if (marks[i] ^ marks[j]).bit_count() <= 2) for i in rows}
    assert {i: found.get(i, i) for i in rows} == rows


def test_personal_data(spark, documents):
    # made up for the test: numbers in unusual formats after words that usually introduce phone numbers
    known = [(i, f"please call me +1 (555) 010-{i:04d} today") for i in range(5)]
    rows = [*known, (7, "please call me 555/010/4477 today"), (8, "invoice of week 555/010/4477x"), (9, "256.1.1.1 card 4111 1111 1111 1111 a@b.co c@d 1.2.3.4"), (10, None), (11, "")]
    found = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found[7][-1] == "phone:15:27" and found[7][1:5] == (0, 0, 0, 0)
    assert found[9][1:5] == (1, 1, 1, 0)
    assert found[10][1:] == found[11][1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert personal_data.personal_data(odd_docs(spark)).count() == len(ROWS)
    assert personal_data.personal_data(documents.limit(0)).count() == 0


def test_personal_data_after_one_word_and_long_chains(spark):
    # made up for the test: numbers after one-word labels, and patterns that only know each other's numbers
    rows = [(i, f"Hello\nTel: +1 555 010 {i:04d}") for i in range(12)] + [(100, "Hello\nTel: 030/1234567")]
    for k, step in enumerate("abcdef"):
        rows += [(1000 + 10 * k + i, f"made step{step} +1 555 02{k} {i:04d}") for i in range(3 if k else 4)]
        rows += [(2000 + 10 * k + i, f"made step{step} 90{k - i}/010/4477") for i in (0, 1) if k >= i]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["spans"] for r in found}[100] == "phone:11:22"
    assert all(r["spans"] == "phone:11:23" for r in found if r["doc_id"] >= 2000)


def test_token_files_round_trip(spark, documents, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    cases = [(1, "a  b \n c "), (2, None), (3, ""), (4, "  "), (5, "don't <|endoftext|>  's\t x"), (6, "Größe 日本語  x \x1c y")]
    for n, docs in enumerate((spark.createDataFrame(cases, "doc_id long, text string"), documents)):
        folder = f"file://{scratch}/{n}"
        found = by_id(token_files.read_back(token_files.write_tokens(docs, folder, path, sequence=64), folder).collect())
        start = 0
        for doc_id, text in sorted(map(tuple, docs.collect())):
            ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
            assert found[doc_id] == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
            start += len(ids)
    index = token_files.write_tokens(documents.limit(0), f"file://{scratch}/none", path)
    assert token_files.read_back(index, f"file://{scratch}/none").count() == 0
    assert token_files.write_tokens(odd_docs(spark), f"file://{scratch}/odd", path).count() == len(ROWS)


def test_token_pieces_are_shared_and_exact(monkeypatch, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER))
    tokenizer.add_special_tokens([AddedToken("<mark>", lstrip=True, normalized=False)])
    tokenizer.save(str(tmp_path / "marked.json"))
    encoder = token_files.PieceEncoder(str(tmp_path / "marked.json"))
    encoder.encode([f"a fox{end} a" for end in ("", ",", ".", "!", "\n", " -", ")", " <mark>")])
    assert [p for p in encoder.number if "fox" in p] == [" fox"]

    rng = np.random.default_rng(5)
    parts = ["a", "don", "'", "t", "'re", "é", "×", "α", "Ж", "日", "\u0301", "1", "½", "_", "-", ",", ".", "?", "(", *[" "] * 6, "  "]
    parts += ["\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "<|endoftext|>", "<", "|", "[", "\x00", "😀", "ɏ", "ɐ", "the"]
    texts = ["", "a <mark> b", *("".join(rng.choice(parts, n)) for n in rng.integers(0, 14, 5000))]
    monkeypatch.setattr(token_files, "REMEMBERED", 1000)
    found = [ids for i in range(0, len(texts), 500) for ids in encoder.encode(texts[i : i + 500])]
    for text, ids in zip(texts, found):
        assert np.frombuffer(ids, encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def base_spans(text):
    """The usual formats as plain patterns."""
    out = []
    for kind, (name, pattern) in enumerate(BASE.items()):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True, "ip": name == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                "card": 14 <= len(number) <= 19 and personal_data.passes_luhn(number), "phone": 10 <= len(number) <= 15,
            }[name]
            out += [(m.start(), kind, m.end())] if good else []
    return sorted(out)


def test_usual_formats_equal_their_patterns():
    rng = np.random.default_rng(8)
    parts = [*"a_b%@@..--++  ()5018", "a@b.c", "1.2.3.4", "256.", "4111 1111 1111 1111", "+1 555 010 4477", "é\n"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        assert personal_data.fixed_formats(text) == base_spans(text), text


def test_personal_data_in_very_long_texts(spark):
    # made up for the test: an address part with thousands of digits, and long runs of one kind
    texts = ["0" * 5000 + "1.1.1.1", "9" * 5000 + ".1.1.1", "x" * 1_000_000 + " a@b.co", "7" * 1_000_000, "@" * 300_000 + "x@y.zz", "+1" * 200_000]
    found = by_id(personal_data.personal_data(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect())
    assert [found[i][2] for i in (0, 1)] == [1, 0] and found[2][1] == found[4][1] == 1


def test_one_row_stays_of_each_group(spark):
    kept = simhash.keep_one_per_group(spark, odd_docs(spark), "")
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["1", "2", "5", "8", "9", "None"] and kept.columns == odd_docs(spark).columns
    assert simhash.keep_one_per_group(spark, odd_docs(spark).limit(0), "").count() == 0

"""SentencePiece encoding with sampled segmentations, and decoding.

A text can be cut into vocabulary pieces in many ways.  They form a lattice
whose paths get a probability from the ranks of their pieces.  :func:`encode`
draws ``k`` distinct paths of every whole text without replacement by the
Gumbel top-k rule: every path has its log probability plus Gumbel noise as its
key, and the ``k`` largest keys win.

The paths are never listed.  A best-first (A*) search keeps regions of the
lattice, each made of the paths that share a beginning and then leave a known
path, under the largest key in the region.  Taking the best region yields the
next sample and splits the region into smaller ones.  Random numbers are hashes
of the row's key and the place in its text, so a row gets the same samples
however the rows are batched.

Pieces never reach from a word into the spaces after it, so a word and all spaces
before it are cut on their own.  Equal ones of a batch share one lattice, and all
arithmetic runs over whole batches at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martlake.llm.tables import read

MODEL = "piece_bpe_32k.model"
SAMPLES = 2
SPACE = "▁"
#: A word with the spaces before it, or the spaces at the end of a text.
WORD = re.compile(" +[^ ]*")
#: Characters outside the vocabulary are spelled in bytes, held here as private-use characters.
BYTE, END = 0xF0000, 0xF0100
#: Characters of text that are worked on together, unless one text alone has more.
BATCH_CHARS = 1_000_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers from counters (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((_mixed(x) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class Pieces:
    """The vocabulary as a trie in flat arrays that many texts can walk at once."""

    def __init__(self, model_file: str) -> None:
        self.processor = sp = SentencePieceProcessor(model_file=model_file)
        pieces: dict[str, int] = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                pieces[chr(BYTE + int(piece[3:5], 16))] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or SPACE in piece.lstrip(SPACE)):
                pieces[piece] = i
        known = "".join(re.escape(p) for p in pieces if len(p) == 1 and ord(p) < BYTE)
        self.unknown = re.compile(f"[^{known}{chr(END)}]")
        steps, ends = {}, {0: -1}
        for piece, i in pieces.items():
            at = 0
            for c in piece:
                at = steps.setdefault(at << 21 | ord(c), len(steps) + 1)
            ends[at] = i
        self.token = np.array([ends.get(s, -1) for s in range(len(steps) + 1)])
        ranks = np.array([max(0.0, -sp.get_score(i)) for i in range(sp.get_piece_size())])
        self.weight = -np.log(ranks + 2)
        self.keys = np.full(1 << 21, -1)
        self.next = np.zeros(1 << 21, np.int64)
        for key, state in steps.items():
            slot = int(self._slot(np.array([key]))[0])
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.next[slot] = key, state

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * GOLDEN >> np.uint64(44)).astype(np.int64)

    def step(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The trie's next states, 0 where there is none."""
        keys = states << 21 | chars
        slots = self._slot(keys)
        seen = self.keys[slots]
        out = np.where(seen == keys, self.next[slots], 0)
        todo = np.flatnonzero((seen != keys) & (seen >= 0))
        while len(todo):
            slots[todo] += 1
            seen = self.keys[slots[todo]]
            out[todo] = np.where(seen == keys[todo], self.next[slots[todo]], 0)
            todo = todo[(seen != keys[todo]) & (seen >= 0)]
        return out

    def spelled(self, words: list[str]) -> str:
        """The words, each closed by ``END``, with unknown characters in bytes."""
        end, in_bytes = chr(END), lambda s: "".join(chr(BYTE + b) for b in s.encode())
        spell = lambda s: self.unknown.sub(lambda m: in_bytes(m[0]), s)
        text = end.join([*words, ""])
        if text.count(end) == len(words):
            return spell(text)
        return end.join([*(in_bytes(end).join(map(spell, w.split(end))) for w in words), ""])  # the character stands in a word


@lru_cache(maxsize=1)
def pieces(model_file: str) -> Pieces:
    return Pieces(model_file)


class Lattice:
    """Lattices of many words in flat arrays: nodes are characters, edges are pieces.

    ``first`` and ``last`` bound each node's edges; an edge has a ``token``, its
    ``source``, the node it leads ``to``, its probability ``p`` among the node's edges when all
    paths beyond are counted, and ``upto``, the sum of p so far at its node.
    """

    def __init__(self, vocabulary: Pieces, words: list[str]) -> None:
        codes = np.frombuffer(vocabulary.spelled(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.is_end = codes == END
        ends = np.flatnonzero(self.is_end)
        self.start = np.concatenate([[0], ends[:-1] + 1])
        at, found = np.flatnonzero(~self.is_end), []
        states, length = np.zeros(len(at), np.int64), 0
        while len(at):
            states = vocabulary.step(states, codes[at + length])
            at, states, length = at[states > 0], states[states > 0], length + 1
            tokens = vocabulary.token[states]
            whole = tokens >= 0
            found.append((at[whole], at[whole] + length, tokens[whole]))
        source, to, token = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        left = (np.repeat(ends, ends + 1 - self.start) - np.arange(len(codes)))[source]
        order = np.argsort(left * len(codes) + source, kind="stable")  # equal words get equal edge order in any batch
        source, to, token, left = source[order], to[order], token[order], left[order]
        weight, beyond = vocabulary.weight[token], np.zeros(len(codes))
        bounds = np.flatnonzero(np.diff(left, prepend=-1, append=-1))
        total = np.empty(len(source))
        for a, b in zip(bounds[:-1], bounds[1:]):  # nodes by their distance to the end of their word
            value = weight[a:b] + beyond[to[a:b]]
            nodes = np.flatnonzero(np.diff(source[a:b], prepend=-1))
            beyond[source[a:b][nodes]] = np.logaddexp.reduceat(value, nodes)
            total[a:b] = value
        p = np.exp(total - beyond[source])
        order = np.argsort(source, kind="stable")
        self.to, self.token, self.p, source = to[order], token[order], p[order], source[order]
        self.source = source
        self.last = np.cumsum(np.bincount(source, minlength=len(codes)))
        self.first = np.append(0, self.last[:-1])
        so_far = np.cumsum(self.p)
        self.upto = so_far - (so_far - self.p)[self.first[source]]
        single = (self.last - self.first)[source] == 1
        self.p[single] = 1.0
        with np.errstate(divide="ignore"):
            self.log_p = np.log(self.p)

    def paths(self, nodes: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random path from each node to the end of its word: all edges in order, and how many each has."""
        lengths, steps = np.zeros(len(nodes), np.int64), []
        live = np.flatnonzero(~self.is_end[nodes])
        at, seed = nodes[live], seeds[live]
        while len(live):
            edge = self.first[at]
            choice = np.flatnonzero(self.last[at] - edge > 1)
            draw = _uniform(seed[choice] + GOLDEN * np.array([len(steps) + 1], np.uint64))
            while len(choice):
                on = (draw > self.upto[edge[choice]]) & (edge[choice] + 1 < self.last[at[choice]])
                choice, draw = choice[on], draw[on]
                edge[choice] += 1
            steps.append((live, edge))
            lengths[live] += 1
            to = self.to[edge]
            more = ~self.is_end[to]
            live, at, seed = live[more], to[more], seed[more]
        starts, edges = np.cumsum(lengths) - lengths, np.empty(lengths.sum(), np.int64)
        for i, (which, edge) in enumerate(steps):
            edges[starts[which] + i] = edge
        return edges, lengths


def _below(mass: np.ndarray, top: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel noise located at log ``mass``, given that it is below ``top``."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(np.isneginf(mass), -np.inf, mass - np.logaddexp(mass - top, np.log(-np.log(u))))


class _Batch:
    """Texts as sequences of word numbers over one lattice."""

    def __init__(self, vocabulary: Pieces, texts: list[str]) -> None:
        split = [WORD.findall(" " + t) if t else [] for t in texts]
        words = list(chain.from_iterable(split))
        numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
        self.word = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        self.size = np.array([*map(len, split)], np.int64)
        self.first = np.cumsum(self.size) - self.size
        self.lattice = Lattice(vocabulary, [w.replace(" ", SPACE) for w in numbers]) if numbers else None


class _Paths:
    """One sampled path of each of some texts, with a search region for every edge: the
    paths that are the same before that edge and take another one there."""

    def __init__(self, n: int, edges: np.ndarray, word: np.ndarray, text: np.ndarray) -> None:
        self.edges, self.word, self.text = edges, word, text
        self.count = np.bincount(text, minlength=n)
        self.start = np.cumsum(self.count) - self.count
        self.branch = np.full(n, -1)
        self.barred: dict[int, set[int]] = {}

    def closed_at(self, text: int, at: int) -> set[int]:
        """Edges that the region at position ``at`` may not take."""
        own = {int(self.edges[self.start[text] + at])}
        return own | self.barred[text] if at == self.branch[text] else own

    def measure(self, lattice: Lattice, top: np.ndarray, seed: np.ndarray) -> None:
        """Set each path's log probability and each region's largest key, which is below ``top``."""
        log_p = lattice.log_p[self.edges]
        through = np.cumsum(log_p)
        has = np.flatnonzero(self.count)
        origin, self.log_p = np.zeros(len(self.count)), np.zeros(len(self.count))
        origin[has] = (through - log_p)[self.start[has]]
        self.log_p[has] = through[self.start[has] + self.count[has] - 1] - origin[has]
        others = 1 - lattice.p[self.edges]
        for text, barred in self.barred.items():
            at = self.start[text] + self.branch[text]
            node, closed = lattice.source[self.edges[at]], [*self.closed_at(text, self.branch[text])]
            left = lattice.last[node] - lattice.first[node] - len(closed)
            others[at] = 1 - lattice.p[closed].sum() if left else 0
        spot = np.arange(len(self.edges)) - self.start[self.text]
        with np.errstate(divide="ignore"):
            mass = through - log_p - origin[self.text] + np.log(np.maximum(others, 0))
        mass[spot < self.branch[self.text]] = -np.inf  # these regions belong to the path it left
        noise = _uniform(_mixed(seed[self.text] ^ GOLDEN) + spot.astype(np.uint64) * GOLDEN)
        self.region = _below(mass, top[self.text], noise)


def _first_paths(batch: _Batch, seed: np.ndarray) -> _Paths:
    text = np.repeat(np.arange(len(batch.size)), batch.size)
    place = np.arange(len(batch.word)) - batch.first[text]
    edges, lengths = batch.lattice.paths(batch.lattice.start[batch.word], _mixed(seed[text] + place.astype(np.uint64)))
    return _Paths(len(batch.size), edges, np.repeat(place, lengths), np.repeat(text, lengths))


def _next_paths(batch: _Batch, seed: np.ndarray, chosen: dict[int, tuple[_Paths, int]]) -> _Paths:
    """Sample the region chosen for each text: the old path up to it, another edge, then any path."""
    lattice, draws = batch.lattice, _uniform(seed)
    heads, head_words, nodes, words, barred = [], [], [], [], {}
    for text, (path, at) in chosen.items():
        a = path.start[text]
        barred[text] = path.closed_at(text, at)
        node = lattice.source[path.edges[a + at]]
        free = [e for e in range(lattice.first[node], lattice.last[node]) if e not in barred[text]]
        share = np.cumsum(lattice.p[free])
        edge = free[min(int(np.searchsorted(share, draws[text] * share[-1])), len(free) - 1)]
        word = int(path.word[a + at])
        heads.append(np.append(path.edges[a : a + at], edge))
        head_words.append(path.word[a : a + at + 1])
        rest = np.arange(word + 1, batch.size[text])
        nodes.append(np.append(lattice.to[edge], lattice.start[batch.word[batch.first[text] + rest]]))
        words.append(np.append(word, rest))
    texts = np.array([*chosen])
    owner, place = np.repeat(texts, [len(x) for x in words]), np.concatenate(words)
    edges, lengths = lattice.paths(np.concatenate(nodes), _mixed(seed[owner] + place.astype(np.uint64)))
    free_count = np.bincount(np.repeat(owner, lengths), minlength=len(batch.size))[texts]
    head_count = np.array([len(h) for h in heads])
    cuts = np.repeat(np.cumsum(free_count) - free_count, head_count)
    found = _Paths(
        len(batch.size),
        np.insert(edges, cuts, np.concatenate(heads)),
        np.insert(np.repeat(place, lengths), cuts, np.concatenate(head_words)),
        np.repeat(texts, free_count + head_count),
    )
    found.branch[texts], found.barred = head_count - 1, barred
    return found


def _take_best(found: list[_Paths], top: np.ndarray) -> dict[int, tuple[_Paths, int]]:
    """Take the region with the largest key of each text out of the search, and set ``top`` to that key."""
    top[:] = -np.inf
    chosen: dict[int, tuple[_Paths, int]] = {}
    for path in found:
        has = np.flatnonzero(path.count)
        highest = np.maximum.reduceat(path.region, path.start[has])
        for text, key in zip(has[highest > top[has]].tolist(), highest[highest > top[has]]):
            a = path.start[text]
            top[text], chosen[text] = key, (path, int(np.argmax(path.region[a : a + path.count[text]])))
    for text, (path, at) in chosen.items():
        path.region[path.start[text] + at] = -np.inf
    return dict(sorted(chosen.items()))


def sample(vocabulary: Pieces, texts: list[str], keys: list[int], k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``k`` segmentations of each text: token ids, log probability, log inclusion score.

    The inclusion score is the chance that a segmentation's key exceeds the
    largest key left out.  A text with fewer segmentations gets them all.
    """
    out: list[list[tuple[np.ndarray, float, float]]] = [[] for _ in texts]
    batch = _Batch(vocabulary, texts)
    if batch.lattice is None:
        return out
    base = _mixed(np.array(keys, np.int64).view(np.uint64) + GOLDEN)
    top = -np.log(-np.log(_uniform(base)))
    found, chosen = [], {}
    for turn in range(k):
        seed = _mixed(base + np.array([turn + 1], np.uint64) * GOLDEN)
        if turn and not chosen:
            break
        found.append(_next_paths(batch, seed, chosen) if turn else _first_paths(batch, seed))
        found[-1].measure(batch.lattice, top, seed)
        chosen = _take_best(found, top)
    for path in found:
        tokens = batch.lattice.token[path.edges].astype(np.int32)
        with np.errstate(divide="ignore", over="ignore"):
            above = path.log_p - top
            score = np.where(above < -30, above, np.log(-np.expm1(-np.exp(above))))
        for text in np.flatnonzero(path.count):
            a = path.start[text]
            out[text].append((tokens[a : a + path.count[text]], float(path.log_p[text]), float(score[text])))
    return out


def _groups(texts: list[str]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    yield slice(start, len(texts))


def encode(docs: DataFrame, model_file: str, k: int = SAMPLES) -> DataFrame:
    """``k`` distinct sampled segmentations of every text, one per row.

    Returns doc_id, sample (from 1), ids, log_p and log_inclusion.  A null or
    empty text gives one row without ids.  Rows with equal doc_id and text get
    equal samples; a null doc_id seeds like 0.  A text with fewer than ``k``
    segmentations gets as many rows as it has.  Other columns are not read.
    """
    schema = "doc_id long, sample int, ids array<int>, log_p double, log_inclusion double"
    names = ["doc_id", "sample", "ids", "log_p", "log_inclusion"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model_file)
        for batch in batches:
            texts, keys = [t or "" for t in batch["text"].to_pylist()], batch["doc_id"].to_pylist()
            for part in _groups(texts) if texts else ():
                found = sample(vocabulary, texts[part], [x or 0 for x in keys[part]], k)
                rows = [(key, i + 1, *s) for key, samples in zip(keys[part], found) for i, s in enumerate(samples or [(np.zeros(0, np.int32), 0.0, 0.0)])]
                ids = [r[2] for r in rows]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    pa.array([r[3] for r in rows], pa.float64()), pa.array([r[4] for r in rows], pa.float64()),
                ], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, schema)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add the ``text`` that each row's ``ids`` spell; a null list gives null, an empty one an empty text."""

    @F.pandas_udf("string")
    def text(ids):
        processor = pieces(model_file).processor
        return ids.map(lambda x: None if x is None else processor.decode([int(i) for i in x]))

    return encoded.withColumn("text", text("ids"))


def model_path() -> str:
    """The public model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def documents_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled segmentations of the whole documents table."""
    return encode(read(spark, folder, "documents"), model_path())


def encode_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of ``docs``, ready for training."""
    return encode(docs, model_path())

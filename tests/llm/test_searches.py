"""Both searches and the token alignment against brute force."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from crashlens.llm import alignment, lexical_search, vector_search
from pyspark.sql import functions as F

TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    """(item_id, rank, doc_id, score) by the formula, document by document."""
    counted = [(i, Counter(terms(text))) for i, text in docs]
    n, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for i, c in counted:
            norm = 10 + 90 * c.total() * n // max(length, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in {*terms(text)} if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        found += [(item_id, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


@pytest.fixture
def small_bounds(monkeypatch):
    """Bounds so small that a few rows fill several bundles, shards, blocks and leaves."""
    for module, bounds in (
        (lexical_search, {"BUNDLE": 3, "PIECE": 40}),
        (vector_search, {"LEAF": 4, "SHARD_VALUES": 200, "QUERY_BLOCK": 7}),
        (alignment, {"PIECE": 64, "REMEMBERED": 20}),
    ):
        for name, value in bounds.items():
            monkeypatch.setattr(module, name, value)


def word_rows(n, seed):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Été", "42", "İx", "a-b"]
    return [(i, " ".join(pick.choices(words, [1 / (j + 1) for j in range(64)], k=pick.randint(1, 40)))) for i in range(n)]


@pytest.mark.parametrize("text_bytes", [lexical_search.TEXT_BYTES, 100])
def test_lexical_search_equals_brute_force(spark, small_bounds, monkeypatch, text_bytes):
    monkeypatch.setattr(lexical_search, "TEXT_BYTES", text_bytes)
    docs = [*word_rows(150, 1), (150, None), (151, ""), (152, " -- "), (None, "w1 w2"), (7, "w3 w3"), (7, "w3 w3"), (153, "w1 " * 2000)]
    items = [*word_rows(8, 2), (8, None), (9, "unheard"), (3, "W1, w1; été"), (3, "W1, w1; été"), (None, "w5")]
    given = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id bigint, text string, term int, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 0) for i in items], "item_id bigint, text string, doc_id int")
    found = lexical_search.best_documents(given, asked, 5)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items, 5)
    if text_bytes > 100:
        assert lexical_search.best_documents(given.limit(0), asked).collect() == []
        assert lexical_search.best_documents(given, asked.limit(0)).collect() == []


def test_vector_search_equals_brute_force(spark, small_bounds):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(0, 1, 6).round(2).tolist()) for i in range(300)]
    vectors += [(i, [0.5] * 6) for i in range(300, 420)]  # a large group of copies
    vectors += [(420, [1e30] * 6), (421, [-1e30, 1.0]), (422, []), (440, [1e30, -1e30, 2.0])]
    unfit = [(423, None), (424, [1.0, None]), (425, [float("nan")]), (426, [float("inf")]), (None, [1.0])]
    given = spark.createDataFrame([(*v, 1) for v in vectors + unfit], "vec_id bigint, embedding array<double>, score int").repartition(3)
    whole = {i: [math.floor(64 * x) for x in v] for i, v in vectors}
    cut = lambda s: max(-(2**63 - 1), min(2**63 - 1, s))
    expected = []
    for i in (i for i in whole if i % 20 == 0):
        scores = sorted((-cut(sum(a * b for a, b in zip(whole[i], v))), j) for j, v in whole.items() if j != i)
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:9], 1)]
    found = vector_search.best_matches(given, F.col("vec_id") % 20 == 0, 9)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.best_matches(given.limit(0), F.lit(True), 9).collect() == []


def test_vector_search_with_few_rows_finds_all(spark):
    given = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (2, [2.0])], "vec_id bigint, embedding array<float>")
    rows = vector_search.best_matches(given, F.col("vec_id") == 1, 9).collect()
    assert sorted(map(tuple, rows)) == [(1, 1, 2, 8192)] * 2 + [(1, 2, 1, 4096)] * 2


def test_galloping_finds_the_rank_of_every_value():
    rng = np.random.default_rng(2)
    for n, m in ((0, 5), (1, 0), (1, 1), (5, 900), (300, 300), (40, 3000), (3000, 3100)):
        short, long = (np.unique(rng.integers(0, 9000, size)) for size in (n, m))
        assert alignment.gallop(short, long).tolist() == np.searchsorted(long, short).tolist()


def spans(ids, parts):
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return [*zip(ids, [0, *ends], ends)]


def tokens_of(text, library, model):
    """(id, start, end) of all tokens in both vocabularies, from whole texts; None if bytes are lost."""
    from crashlens.llm.word_counts import byte_letters

    values = {letter: value for value, letter in enumerate(byte_letters())}
    a = library.encode(f" {text}", add_special_tokens=False).ids
    b = model.encode(text)
    parts_a = [bytes(values[c] for c in library.id_to_token(i)) for i in a]
    parts_b = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if text and b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
        return spans(a, parts_a), spans(b, parts_b)
    return None


def test_alignment_equals_brute_force(spark, small_bounds):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    model_path = os.path.join(folder, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=model_path)
    pick = random.Random(4)
    parts = ["the", "ship", " ", "  ", "\n", "\n ", "é", "日本", "<s>", "<|endoftext|>", "12", "don't", "\t", "▁", "unbelievable"]
    texts = ["".join(pick.choice(parts) + " " * pick.randint(0, 1) for _ in range(pick.randint(1, 40))) for _ in range(120)]
    texts += [None, "", " ", "x", "the ship " * 300, "the ship " * 300, "a ▁ lost"]
    given = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, pairs int").repartition(3)

    found = {i: tokens_of(t, library, model) if t else None for i, t in enumerate(texts)}
    assert sum(f is None for f in found.values()) > 3
    links = {i: [(x, y) for x, s, e in f[0] for y, u, v in f[1] if u < e and v > s] for i, f in found.items() if f}
    counts = Counter(pair for linked in links.values() for pair in {*linked})
    best: dict[int, int] = {}
    for (a, _), count in counts.items():
        best[a] = max(best.get(a, 0), count)
    expected = []
    for i, both in found.items():
        if not both:
            expected.append((i, 0, 0, 0, 0, "", 0, 0))
            continue
        common = sorted({e for *_, e in both[0]} & {e for *_, e in both[1]})
        groups = ["|".join(",".join(str(x) for x, s, e in side if a <= s and e <= b) for side in both) for a, b in zip([0, *common], common)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        usual = sum(counts[pair] == best[pair[0]] for pair in links[i])
        expected.append((i, len(both[0]), len(both[1]), len(groups), len(links[i]), digest, usual, sum(counts[p] for p in links[i])))
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    assert sorted(map(tuple, alignment.alignment_report(given, ranks, model_path).collect())) == expected
    assert alignment.alignment_report(given.limit(0), ranks, model_path).collect() == []

"""The kernels against brute force, the tokenizers' own libraries and held-out samples."""

from __future__ import annotations

import json
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from crashlens.llm import chat_format, exact_dedup, line_rules, mixing, ragged, secret_scan, sharding, simhash
from crashlens.llm.byte_pairs import SPLIT_PATTERN, MergeTable
from crashlens.llm.components import components
from crashlens.llm.rows import LARGE_GROUPS, join_groups, with_row_key
from crashlens.llm.word_counts import WordMerges


def made_up_texts(n=3000, seed=1):
    """Random strings of characters that tokenizers treat differently."""
    pick = random.Random(seed)
    letters = "ab c'sStTllve\n\té1٣%!ΣσςİßA \x1c<|>　"
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 60))) for _ in range(n)]
    return [*texts, "a" * 5000, " " * 300 + "x", "<|endoftext|> it's<|startoftext|>", "", None]


@pytest.mark.parametrize("name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def test_merge_replay_equals_tiktoken(name):
    import tiktoken

    table = MergeTable.read(os.path.join(os.environ["TOKENIZER_DIR"], name))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=table.ids, special_tokens={})
    texts = made_up_texts()
    ids = table.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode_ordinary_batch([t or "" for t in texts])
    assert table.decode(ids).to_pylist() == [(t or "").encode() for t in texts]


def test_long_texts_are_encoded_in_pieces():
    """However small the pieces and however little is remembered, the ids stay the same."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = pa.array(["one  two\n three " * 40, None, "x" * 300, *made_up_texts(200)])
    expected = MergeTable.read(path).encode(texts)
    sizes = [sum(map(len, parts)) for _, parts in ragged.pieces(texts, 64)]
    assert len(sizes) > 50 and sum(sizes) == sum(len(t or "") for t in texts.to_pylist())
    assert MergeTable(MergeTable.read(path).tokens, at_once=64).encode(texts) == expected


def test_merges_out_of_order_follow_the_word():
    """In this vocabulary a merge makes a pair of lower rank, which then goes first."""
    table = MergeTable([bytes([b]) for b in range(256)] + [b"abc", b"ab", b"cab", b"bca"], r"\S+|\s+")
    words = ["".join(w) for w in {tuple(random.Random(i).choices("abc", k=9)) for i in range(300)}]
    assert table.encode(pa.array(words)).to_pylist() == [table.merge_one(w.encode()) for w in words]


def test_counts_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path) as file:
        merges = WordMerges(json.load(file))
    texts = made_up_texts()
    library = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert merges.count(pa.array(texts)).to_pylist() == [len(x.ids) for x in library]


def test_polynomials_join_at_any_cut():
    data = np.random.default_rng(1).integers(0, 256, 1000)
    for prime in exact_dedup.PRIMES:
        h = exact_dedup.Polynomial(prime)
        assert {h.join(h.chunk(data[:k]), h.chunk(data[k:]), 1000 - k) for k in (0, 1, 500, 1000)} == {h.chunk(data)}


def test_texts_with_equal_fingerprints_are_told_apart(spark):
    docs = spark.createDataFrame([(i, f"text {i % 40}") for i in range(80)], "doc_id int, text string")
    rows = exact_dedup.duplicate_report(docs, primes=(7,)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {(i, i % 40, 2) for i in range(80)}


def test_fingerprint_bits_are_the_majority_of_the_shingles():
    for text in ("", "One", "one two", "One two\x0b three  FOUR é", "a b " * 50):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text.encode()) == expected


@pytest.mark.parametrize("bucket", [60, 1024])
def test_near_links_connect_what_brute_force_connects(spark, bucket):
    pick = random.Random(3)
    prints = {pick.getrandbits(64) for _ in range(60)}
    for p in [*prints][:8]:
        for _ in range(40):
            prints.add(p := p ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))))
    values = np.array(sorted(prints), np.uint64)
    label = np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    while (lower := np.where(near, label, len(values)).min(1)).tolist() != label.tolist():
        label = lower
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "print bigint")
    found = {r.node: r.root for r in components(simhash.near_links(table, 3, bucket)).collect()}
    groups = defaultdict(set)
    for v in values.view(np.int64).tolist():
        groups[found.get(v, v)].add(v)
    expected = defaultdict(set)
    for v, k in zip(values.view(np.int64).tolist(), label.tolist()):
        expected[k].add(v)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_allowances_add_up_and_avoid_the_crowded_part():
    counts = np.ones((4, 2**16), np.int64)
    counts[0] = 0
    counts[0, 5] = 2**16
    found = simhash.allot(counts)
    assert sum(found) == 0 and found[0] == -1


def test_line_measures_equal_a_plain_count(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choices(["a ", "b ", "c", "\n", "#", " ", "\t", "é "], k=pick.randint(0, 90))) for _ in range(300)]
    rows = line_rules.quality_report(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    for r in rows:
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), len("".join(words)), text.count("#"), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_models_tell_held_out_tokens_apart(spark):
    # Made-up prose to learn from, made-up identifiers and random strings to judge.
    prose = "the service reads every request and returns the current account of a customer or an error message " * 3
    docs = spark.createDataFrame([(i, f"{prose} {i}") for i in range(50)], "doc_id int, text string")
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    usual = ["customer_account_service", "readCurrentAccountMessage", "requests/errors/customers", "-" * 40, "12345678901234567890"]
    pick = random.Random(9)
    secret = ["".join(pick.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=32)) for _ in range(50)]
    table = spark.createDataFrame([(t,) for t in usual + secret], "token string")
    found = {r.token: r.ratio > secret_scan.MIN_RATIO for r in table.select("token", secret_scan.log_ratio(F.col("token"), model).alias("ratio")).collect()}
    assert not any(found[t] for t in usual)
    assert sum(found[t] for t in secret) >= 48


def test_copies_count_once_among_the_training_texts(spark):
    # Made-up texts, each of them 30 times.
    docs = spark.range(900).selectExpr("id as doc_id", "concat('a text on subject ', id % 30) as text")
    random_tokens = secret_scan.labelled_samples(docs, 20).where("random")
    assert random_tokens.count() == random_tokens.distinct().count() == 5 * 20


def test_weights_meet_every_target(spark):
    cells = [("a", "en", "x", 900), ("a", "de", "y", 50), ("b", "en", "y", 40), ("b", "de", "x", 10), (None, "en", "x", 30)]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, n_tokens bigint")
    shares = {"source": {"a": 0.5, "b": 0.3, None: 0.2}, "lang": {"en": 0.7, "de": 0.3}, "topic": {"x": 0.6, "y": 0.4}}
    targets = {k: spark.createDataFrame([*v.items()], f"{k} string, share double") for k, v in shares.items()}
    rows = mixing.raked(cells, targets).collect()
    for name, wanted in shares.items():
        for value, share in wanted.items():
            assert sum(r.weight for r in rows if r[name] == value) == pytest.approx(share, abs=2e-3)


def test_sampled_tokens_meet_every_target(spark):
    # Made-up documents; few of them are about accounts, in German or from source b.
    docs = spark.range(40_000).selectExpr(
        "id as doc_id", "if(id % 10 = 0, 'b', 'a') as source", "if(id % 7 = 0, 'de', 'en') as lang",
        "if(id % 53 = 0, 'my password is lost', 'a plain old text') as text",
    )
    rows = mixing.mixture_report(docs)
    for name in mixing.DIMENSIONS:
        sums = rows.groupBy(name).agg(F.sum("n_tokens").alias("all"), F.sum(F.when(F.col("kept"), F.col("n_tokens"))).alias("kept")).collect()
        wanted = [r["all"] ** mixing.FLATTEN for r in sums]
        for row, share in zip(sums, wanted):
            assert row["kept"] / sum(r["kept"] for r in sums) == pytest.approx(share / sum(wanted), rel=0.08)


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    # One text holds a third of all rows, more than a shard can take.
    texts = ["same"] * 100 + [f"pair {i // 2}" for i in range(60)] + [f"single {i}" for i in range(143)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = sharding.assign_shards(docs, 7).collect()
    places, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        places[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert sorted(map(len, places.values())) == [43] * 5 + [44] * 2
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sum(len(h) > 1 for t, h in homes.items() if t.startswith("pair")) <= 6
    assert len(homes["same"]) <= 5


def test_pairs_stay_together_where_every_text_has_a_copy(spark):
    docs = spark.range(2400).selectExpr("id as doc_id", "concat('pair ', id div 2) as text")
    homes, sizes = defaultdict(set), Counter()
    for r in sharding.assign_shards(docs, 24).collect():
        homes[r.doc_id // 2].add(r.shard)
        sizes[r.shard] += 1
    assert all(len(h) == 1 for h in homes.values())
    assert set(sizes.values()) == {100}


def test_a_large_group_takes_no_more_shards_than_it_needs(spark):
    # A third of all rows have one text, as many as 8 of 24 shards hold; others come in pairs.
    docs = spark.range(2400).selectExpr(
        "id as doc_id", "case when id < 800 then 'same' when id < 1100 then concat('pair ', id div 2) else concat('single ', id) end as text"
    )
    rows = sharding.assign_shards(docs, 24).collect()
    assert set(Counter(r.shard for r in rows).values()) == {100}
    assert len({r.shard for r in rows if r.doc_id < 800}) == 8
    assert all(len({r.shard for r in rows if r.doc_id // 2 == k}) == 1 for k in range(400, 550))


def test_labels_spread_along_links_that_are_no_cliques(spark):
    """40 rings of 25 groups; neighbours in a ring share a passage, and a few passages join two rings."""
    n, ring, shards = 1000, 25, 5
    pairs = [(i, i // ring * ring + (i + 1) % ring) for i in range(n)] + [(i, (i + ring) % n) for i in range(0, n, 3 * ring)]
    links = [(str(i), k) for k, pair in enumerate(pairs) for i in pair]
    start = {str(i): random.Random(i).randrange(shards) for i in range(n)}
    groups = spark.createDataFrame([(d, 1, s) for d, s in start.items()], "digest string, copies bigint, label int")
    found = sharding.propagate(groups, spark.createDataFrame(links, "digest string, passage bigint"), [n // shards] * shards)
    labels = {r.digest: r.label for r in found.collect()}
    cut = lambda label: sum(label[str(a)] != label[str(b)] for a, b in pairs)
    assert labels.keys() == start.keys() and cut(labels) < 0.5 * cut(start)
    assert max(Counter(labels.values()).values()) < 1.15 * n / shards


def test_documents_with_a_long_line_in_common_share_a_shard(spark):
    line = "this line stands in every document of its family and is long enough to link them: {}"
    texts = [f"{i}\n{line.format(i // 10)}\n{'x' * (i % 7)}" for i in range(1500)] + [f"single {i}" for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    shard = {r.doc_id: r.shard for r in sharding.assign_shards(docs, 24).collect()}
    assert set(Counter(shard.values()).values()) == {100}
    whole = sum(len({shard[i] for i in range(k, k + 10)}) == 1 for k in range(0, 1500, 10))
    assert whole > 110


def test_rows_enter_shards_as_far_as_others_leave_them():
    # All want to swap places: full shards let everyone in.  Where more want to come than go, some stay out.
    assert sharding.accepted({(0, 1): 5, (1, 0): 5}, [5, 5]) == [1.0, 1.0]
    assert sharding.accepted({(0, 0): 4, (1, 0): 8, (0, 1): 2, (1, 1): 2}, [10, 10]) == pytest.approx([0.75, 1.0])


def test_templates_that_rewrite_history_are_found():
    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "x<|im_end|>y")]
    plain = chat_format.format_conversation(turns, chat_format.marked_turns)
    assert not plain["rewrites"]
    assert [chat_format.unescape(plain["formatted"][a:b]) for a, b in plain["loss"]] == ["b", "x<|im_end|>y"]
    last_only = lambda t: "".join(f"[{r}]{x if i == len(t) - 1 else ''}" for i, (r, x) in enumerate(t))
    found = chat_format.format_conversation(turns, last_only)
    assert found["rewrites"] and found["loss"] == []


@pytest.mark.parametrize(
    "template",
    [
        lambda turns: "".join(f"{'<start>' if i == 0 else ''}{role}: {text}\n" for i, (role, text) in enumerate(turns)),
        lambda turns: "".join(f"{i}. {role}: {text}\n" for i, (role, text) in enumerate(turns)),
    ],
    ids=["mark before the first turn", "numbered turns"],
)
def test_trained_text_is_whole_where_frames_differ(template):
    # Made-up turns; an assistant opens the conversation.
    turns = [("assistant", "answer"), ("user", "question"), ("assistant", ""), ("user", "")] * 4
    found = chat_format.format_conversation(turns, template)
    assert [found["formatted"][a:b] for a, b in found["loss"]] == ["answer", ""] * 4
    assert all(a <= b for a, b in found["loss"])


def test_rows_keep_their_key_when_read_again(odd_docs):
    keys = lambda d: sorted(map(tuple, with_row_key(d).select("row_file__", "row_index__").collect()))
    assert keys(odd_docs) == keys(odd_docs.select("doc_id")) and len(set(keys(odd_docs))) == 11


def test_rows_of_large_and_small_groups_meet_their_facts(spark):
    # Large groups hold over one in LARGE_GROUPS rows: here 0, but not the pairs.
    n = 2 * LARGE_GROUPS + 1000
    rows = spark.range(n).select("id", F.greatest(F.lit(0), F.floor((F.col("id") - 900) / 2)).alias("key"))
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first"))
    found = join_groups(rows, groups, ["key"], "size")
    assert found.count() == n and found.where("size = 902").count() == 902
    assert found.where("key > 0 and (size != 2 or id - first not in (0, 1))").isEmpty()

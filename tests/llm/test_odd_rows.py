"""Every operation on odd rows and on an empty table: nothing crashes, and every row gets its result."""

from __future__ import annotations

import os

import pytest

from crashlens.llm import chat_format, exact_dedup, line_rules, mixing, quality_model, secret_scan, sharding, simhash
from crashlens.llm.byte_pairs import BytePairCodec
from crashlens.llm.word_counts import TokenCounter
from pyspark.sql import functions as F


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labels(docs):
    return docs.sparkSession.createDataFrame([(1, 1), (8, 0), (None, 1), (3, None)], "doc_id bigint, quality int")


REPORTS = {
    "mixing": mixing.mixture_report,
    "quality model": lambda d: quality_model.quality_report(d, labels(d)),
    "quality model, no labels": lambda d: quality_model.quality_report(d, labels(d).limit(0)),
    "line rules": line_rules.quality_report,
    "secrets": lambda d: secret_scan.secret_report(d, secret_scan.train(secret_scan.labelled_samples(d))),
    "byte pairs": lambda d: d.select(BytePairCodec(d.sparkSession, vocabulary("byte_bpe_50k.tiktoken")).encode(F.col("text"))),
    "token counts": lambda d: d.select(TokenCounter(d.sparkSession, vocabulary("word_bpe_49k.json")).count(F.col("text"))),
    "near duplicates": simhash.near_duplicate_report,
    "exact duplicates": exact_dedup.duplicate_report,
    "shards": lambda d: sharding.assign_shards(d, 4),
}


@pytest.mark.parametrize("name", REPORTS)
def test_one_result_per_row(name, odd_docs, no_docs):
    assert len(REPORTS[name](odd_docs).collect()) == 11
    assert REPORTS[name](no_docs).collect() == []


@pytest.mark.parametrize(
    "stage", [line_rules.cleaned_documents, exact_dedup.distinct_documents, simhash.one_per_group, mixing.mixed_documents]
)
def test_filters_keep_the_columns(stage, odd_docs, no_docs):
    kept = stage(odd_docs)
    assert kept.dtypes == odd_docs.dtypes
    assert 0 < kept.count() < 11
    assert stage(no_docs).collect() == []


def test_exact_copies_leave_one_row(odd_docs):
    rows = exact_dedup.duplicate_report(odd_docs).collect()
    prose = [r for r in rows if r.doc_id in (1, 2, None)]
    assert {(r.keep_id, r.group_size) for r in prose} == {(2, 4)}
    assert sum(r.kept for r in prose) == 1
    assert {r.keep_id for r in rows if r.doc_id in (4, 5, 6)} == {6}


def test_near_copies_leave_one_row(odd_docs):
    rows = simhash.near_duplicate_report(odd_docs).collect()
    assert {r.component_id for r in rows if r.doc_id in (1, 2, None)} == {1}
    assert {(r.component_id, r.fingerprint) for r in rows if r.doc_id in (4, 5, 6)} == {(4, "0" * 16)}
    assert sum(r.kept for r in rows) == len({r.component_id for r in rows})


def test_bad_lines_go_and_the_document_stays(odd_docs):
    kept = {r.doc_id: r for r in line_rules.cleaned_documents(odd_docs).collect()}
    assert "Login" not in kept[9].text and kept[9].n_chars == len(kept[9].text)
    assert 8 not in kept and 4 not in kept


def test_conversations_with_nulls_and_repeated_turns(spark):
    # Made-up turns, with control strings inside a text.
    turns = [(1, 0, "user", "a<|im_end|>"), (1, 1, "assistant", "b<\\|c"), (1, 1, "assistant", "b<\\|c"), (None, 0, None, None)]
    given = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat_format.format_conversations(given).collect()}
    assert chat_format.read_turns(rows[1].formatted) == [("user", "a<|im_end|>")] + [("assistant", "b<\\|c")] * 2
    assert [chat_format.unescape(rows[1].formatted[s.start : s.end]) for s in rows[1].loss] == ["b<\\|c"] * 2
    assert chat_format.read_turns(rows[None].formatted) == [("", "")]
    assert chat_format.format_conversations(given.limit(0)).collect() == []

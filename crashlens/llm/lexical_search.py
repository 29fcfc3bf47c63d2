"""Ranked lexical search: the best documents for every item of a set of query texts.

The index is split by term.  Each owner holds the postings of some terms, from
the rarest to the most common.  Bundles of items visit one owner after the
other and carry the scores that their documents have so far; every owner adds
its whole-number contributions.  On the way a bundle leaves behind documents
that can no longer be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crashlens.llm.rows import saved

#: Bytes of query text whose terms are looked for in one reading of the documents.
TEXT_BYTES = 1 << 24

#: Items in a bundle, term owners that it visits, and bytes of a text that are split at once.
BUNDLE = 256
OWNERS = 4
PIECE = 1 << 22

#: No term adds more than this times its weight.
UNIT = 10**6

#: Letters in lower case; what separates terms becomes a space.
SPACED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

INDEX = "block long, term int, places array<int>, counts array<int>, doc_ids array<long>, lengths array<long>"
SCORES = "block long, bundle int, doc_ids array<long>, lengths array<long>, items array<int>, places array<int>, scores array<long>"
BEST = "item int, doc_id long, score long"


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, as lists of bounded size."""
    text, at = text.translate(SPACED), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([*starts, len(values)], pa.int32()), pa.array(values))


def indexed(batch: pa.RecordBatch, known: dict[bytes, int], block: int) -> pa.Table:
    """The postings of one block of documents, by term, and in a row without a term its documents."""
    lengths, found = np.zeros(len(batch), np.int64), [np.empty(0, np.int64)]
    for i, text in enumerate(batch.column("text")):
        for terms in terms_of(text.as_py() or b""):
            lengths[i] += len(terms)
            numbers = np.fromiter(map(known.get, terms, repeat(-1)), np.int64, len(terms))
            found.append(numbers[numbers >= 0] * len(batch) + i)
    keys, counts = np.unique(np.concatenate(found), return_counts=True)
    terms, places = np.divmod(keys, len(batch))
    starts = np.flatnonzero(np.diff(terms, prepend=-1))
    n = len(starts)
    nothing = lambda kind: pa.nulls(n, pa.list_(kind))
    postings = [np.full(n, block), terms[starts].astype(np.int32), lists(places.astype(np.int32), starts),
                lists(counts.astype(np.int32), starts), nothing(pa.int64()), nothing(pa.int64())]
    ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("doc_id"))
    documents = [[block], pa.nulls(1, pa.int32()), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, pa.list_(pa.int32())),
                 ids, lists(lengths, [0])]
    return pa.concat_tables([pa.table(postings, names(INDEX)), pa.table(documents, names(INDEX))])


def build_index(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """The postings of the known terms in all documents, in blocks of one Arrow batch each."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(known)

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, batch in enumerate(batches):
            if len(batch):
                yield from indexed(batch, vocabulary.value, first + i).to_batches()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return saved(texts.mapInArrow(index_blocks, INDEX))


def flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a list column, end to end."""
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def add_terms(bundle: pa.Table, postings: pa.Table, mean: tuple[int, int], rest: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The scores of a bundle after one more owner, as (items, places, scores), without those that cannot win.

    ``mean`` is the length of all documents and their number.  ``rest`` says
    what the owners still to come can add at most for each item.
    """
    norms = 10 + 90 * flat(bundle, "lengths") * mean[1] // mean[0]
    scores = np.zeros((len(rest), len(norms)), np.int64)
    scores[flat(bundle, "items"), flat(bundle, "places")] = flat(bundle, "scores")
    places, counts, users = flat(postings, "places"), flat(postings, "counts").astype(np.int64), flat(postings, "items")
    gains = 10**9 * counts // (1000 * counts + 8 * norms[places])
    ends, user_ends = (np.cumsum(postings[x].combine_chunks().value_lengths()).tolist() for x in ("places", "items"))
    begin = user_begin = 0
    for weight, end, user_end in zip(postings["weight"].to_pylist(), ends, user_ends):
        where, gain = places[begin:end], weight * gains[begin:end]
        for item in users[user_begin:user_end].tolist():
            scores[item, where] += gain
        begin, user_begin = end, user_end
    kth = np.partition(scores, -k, axis=1)[:, -k] if len(norms) >= k else np.zeros(len(rest), np.int64)
    items, places = np.nonzero((scores > 0) & (scores + rest[:, None] >= kth[:, None]))
    return items, places, scores[items, places]


def select_best(ids: pa.Array, items: np.ndarray, places: np.ndarray, scores: np.ndarray, k: int) -> pa.Table:
    """The k best documents of every item in one block, equal scores by id."""
    order = np.lexsort((ids.fill_null(np.iinfo(np.int64).max).to_numpy()[places], -scores, items))
    items = items[order]
    best = np.arange(len(items)) - np.searchsorted(items, items) < k
    order = order[best]
    return pa.table([items[best].astype(np.int32), ids.take(pa.array(places[order])), scores[order]], names(BEST))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest scores for every item, as (item_id, rank, doc_id, score).

    ``items`` has an item_id and a text, ``docs`` a doc_id and a text.  Terms
    are runs of letters A-Z in either case, digits and all characters beyond
    ASCII.  Equal scores rank by doc_id, null last.  A null or empty text has
    no terms: such items find nothing, and such documents are never found.
    Repeated rows are ranked each on their own.  Empty tables give an empty result.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // TEXT_BYTES))
    if parts == 1:
        return best_of_part(docs, items, k)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    return reduce(DataFrame.unionByName, (best_of_part(docs, items.where(part == i), k) for i in range(parts)))


def best_of_part(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``best_documents`` for items whose terms fit in memory."""
    spark = docs.sparkSession
    items = items.select("item_id", F.col("text").cast("binary").alias("text"))
    asked = items.collect()
    uses: dict[bytes, list[int]] = {}
    for i, item in enumerate(asked):
        for term in {t for terms in terms_of(bytes(item.text or b"")) for t in terms}:
            uses.setdefault(term, []).append(i)
    index = build_index(docs, {term: i for i, term in enumerate(uses)})

    # What the corpus says about every term; no more rows than the items have terms.
    figures = index.groupBy("term").agg(
        F.sum(F.size("places")).alias("df"),
        F.sum(F.size(F.filter("lengths", lambda n: n > 0))).alias("n"),
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("length"),
    )
    seen = {row.term: row for row in figures.collect()}
    total = seen.pop(None, None)
    n, length = (total.n, max(total.length, 1)) if total else (0, 1)
    weight = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * row.df + 1))) for term, row in seen.items()}

    # Owners have about equal work; the rarest terms come first, so that bundles drop documents early.
    users = list(uses.values())
    ordered = sorted(seen, key=lambda term: (-weight[term], term))
    work = np.cumsum([seen[term].df * len(users[term]) for term in ordered])
    owners = [int(w * OWNERS // (work[-1] + 1)) for w in work]
    rest = np.zeros((OWNERS + 1, -(-len(asked) // BUNDLE) * BUNDLE), np.int64)
    shares = []
    for term, owner in zip(ordered, owners):
        rest[owner, users[term]] += UNIT * weight[term]
        for bundle in {i // BUNDLE for i in users[term]}:
            shares.append((term, owner, weight[term], bundle, [i % BUNDLE for i in users[term] if i // BUNDLE == bundle]))
    rest = rest[::-1].cumsum(0)[::-1].reshape(OWNERS + 1, -1, BUNDLE)
    terms = spark.createDataFrame(shares, "term int, owner int, weight long, bundle int, items array<int>")

    def visit(scores: DataFrame, owner: int) -> DataFrame:
        """Take all bundles to one owner; the last one gives their best documents."""

        def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
            number = bundle["bundle"][0].as_py()
            items, places, values = add_terms(bundle, postings, (length, n), rest[owner + 1, number], k)
            if owner == OWNERS - 1:
                ids = bundle["doc_ids"].combine_chunks().flatten()
                return select_best(ids, items + number * BUNDLE, places, values, k)
            found = [lists(x, [0]) for x in (items.astype(np.int32), places.astype(np.int32), values)]
            return pa.table([*bundle.select(names(SCORES)[:4]).columns, *found], names(SCORES))

        held = index.join(F.broadcast(terms.where(F.col("owner") == owner)), "term")
        held = held.select(F.col("block").alias("at"), F.col("bundle").alias("of"), "places", "counts", "weight", "items")
        schema = BEST if owner == OWNERS - 1 else SCORES
        return scores.groupBy("block", "bundle").cogroup(held.groupBy("at", "of")).applyInArrow(add, schema)

    bundles = F.explode(F.sequence(F.lit(0), F.lit(len(rest[0]) - 1))) if asked else F.explode(F.array().cast("array<int>"))
    empty = [F.array().cast(kind).alias(name) for name, kind in (("items", "array<int>"), ("places", "array<int>"), ("scores", "array<long>"))]
    start = index.where("term IS NULL").select("block", bundles.alias("bundle"), "doc_ids", "lengths", *empty)
    best = reduce(visit, range(OWNERS), start)

    key = StructType([StructField("item", IntegerType()), items.schema["item_id"]])
    named = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(asked)], key)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (
        best.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .join(F.broadcast(named), "item")
        .select("item_id", "rank", "doc_id", "score")
    )

"""Mix sources to target weights by iterative proportional fitting.

The tokens of the corpus are counted per cell of source, language and topic.
The cells' sampling rates are then raked: scaled to the target shares of one
dimension after another until all of them hold.  No rate exceeds one at any
time, so the sample itself has the target shares, and it is as large as that
allows.  Only cells are iterated on, never documents; they fit on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from crashlens.llm.rows import KEY, saved, with_row_key, without_rows, words_of
from crashlens.operators.relational import join_lookup, unit_uniform

DIMENSIONS = ("source", "lang", "topic")

#: A text belongs to the first topic whose terms it holds, else to "general".
TOPICS = {
    "licences": r"(?i)licen[cs]e|copyright|warranty|lizenz|licencia",
    "accounts": r"(?i)password|passwd|api_?key|token|secret",
    "contacts": r"@|https?://|\+?\d[\d ()-]{7,}\d",
}

#: Share of the corpus tokens to keep, if the targets can be met with so many.
BUDGET = 0.5

#: Without given targets, a value's share is its present share to this power, scaled to one.
FLATTEN = 0.7

#: Raking ends after so many rounds, or once no sum is off its target by more than this part of it.
ROUNDS = 100
TOLERANCE = 1e-3


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The topic of a text; null is "general"."""
    found = F.lit("general")
    for name, terms in reversed(topics.items()):
        found = F.when(text.rlike(terms), name).otherwise(found)
    return found


def flattened(cells: DataFrame, dimension: str, power: float = FLATTEN) -> DataFrame:
    """Targets that raise the small values of a dimension and lower the large ones."""
    return cells.groupBy(dimension).agg(F.pow(F.sum("n_tokens").cast("double"), F.lit(power)).alias("share"))


def bounded_rates(
    tokens: np.ndarray, values: list[np.ndarray], shares: list[np.ndarray], kept: float
) -> tuple[np.ndarray, float]:
    """Rates of at most one that keep ``kept`` tokens with the target shares, and the largest miss.

    ``values`` has for each dimension the number of every cell's value, and
    ``shares`` the target of every value.  The miss is a part of the target.
    """
    asked, miss = np.ones(len(tokens)), np.inf
    for _ in range(ROUNDS):
        for value, share in zip(values, shares):
            full, factor = np.zeros(len(tokens), bool), np.ones(len(share))
            while True:
                # Where a cell has too few tokens, the others of the same value make up for it.
                open_sum = np.bincount(value, np.where(full, 0, tokens * asked), len(share))
                left = share * kept - np.bincount(value, np.where(full, tokens, 0), len(share))
                np.divide(left, open_sum, out=factor, where=open_sum > 0)
                over = ~full & (asked * factor[value] > 1)
                if not over.any():
                    break
                full |= over
            asked = np.minimum(asked * factor[value], 1e100)
        rates = np.minimum(asked, 1)
        sums = [np.bincount(value, tokens * rates, len(share)) for value, share in zip(values, shares)]
        miss = max(np.max(np.abs(s - t * kept) / np.maximum(t * kept, 1e-100)) for s, t in zip(sums, shares))
        if miss <= TOLERANCE:
            break
    return rates, float(miss)


def largest_sample(
    tokens: np.ndarray, values: list[np.ndarray], shares: list[np.ndarray], budget: float
) -> np.ndarray:
    """The rates that keep the most tokens, up to ``budget`` of all, with which the targets are met.

    If a sample of no size meets them, it comes as near as a very small one would.
    """
    most = budget * tokens.sum()
    rates, miss = bounded_rates(tokens, values, shares, most)
    if miss <= TOLERANCE:
        return rates
    low, high = most * 1e-9, most
    best, least = bounded_rates(tokens, values, shares, low)
    while high > 1.005 * low:
        middle = (low * high) ** 0.5
        rates, miss = bounded_rates(tokens, values, shares, middle)
        if miss <= max(least, TOLERANCE):
            low, best = middle, rates
        else:
            high = middle
    return best


def raked(cells: DataFrame, targets: Mapping[str, DataFrame], budget: float = BUDGET) -> DataFrame:
    """Cells with the ``rate`` at which their documents are sampled, and their ``weight`` in the sample.

    The sums of the weights have the target shares in every dimension.
    ``targets`` has for each dimension a table of its values and their
    ``share``; shares are scaled to one over the values that have tokens, and
    a value without a target gets none.  Null is a value like any other.  No
    document is taken twice, so less than ``budget`` of all tokens is kept
    where the targets ask for more of a value than there is.
    """
    table = cells.toArrow()
    tokens = table["n_tokens"].to_numpy().astype(float)
    values, shares = [], []
    for name, target in targets.items():
        wanted = dict(target.select(name, F.col("share").cast("double")).collect())
        coded = pa.concat_arrays(table[name].chunks or [pa.array([], table[name].type)]).dictionary_encode("encode")
        values.append(coded.indices.to_numpy())
        there = np.bincount(values[-1], tokens, len(coded.dictionary)) > 0
        share = np.array([wanted.get(v) or 0.0 for v in coded.dictionary.to_pylist()]) * there
        shares.append(share / (share.sum() or 1.0))
    rates = np.zeros(len(tokens))
    if (some := tokens > 0).any():
        rates[some] = largest_sample(tokens[some], [v[some] for v in values], shares, budget)
    weights = tokens * rates / ((tokens * rates).sum() or 1.0)
    table = table.append_column("weight", pa.array(weights)).append_column("rate", pa.array(rates))
    schema = StructType([*cells.schema.fields]).add("weight", DoubleType()).add("rate", DoubleType())
    return cells.sparkSession.createDataFrame(table, schema)


def mixture_report(
    docs: DataFrame,
    targets: Mapping[str, DataFrame] | None = None,
    budget: float = BUDGET,
    seed: int = 42,
) -> DataFrame:
    """One row per document with its cell, its sampling rate and whether it was sampled, and its row key.

    Tokens are words here.  Null in ``source`` or ``lang`` is a value of its
    own; a null or empty text has no tokens and is sampled at its cell's rate.
    The draw depends on ``seed``, ``doc_id`` and the number of tokens, so
    repeated rows stay or go together.  An empty table gives an empty one.
    """
    text = F.col("text")
    rows = with_row_key(docs).select(
        *KEY, "doc_id", "source", "lang", topic_of(text).alias("topic"), F.size(words_of(text)).cast("bigint").alias("n_tokens")
    )
    rows = saved(rows.withColumn("cell", F.to_json(F.struct(*DIMENSIONS))))
    cells = saved(rows.groupBy("cell", *DIMENSIONS).agg(F.sum("n_tokens").alias("n_tokens")))
    targets = {d: (targets or {}).get(d) or flattened(cells, d) for d in DIMENSIONS}
    rates = raked(cells, targets, budget).select("cell", "weight", "rate")
    return join_lookup(rows, rates, ["cell"], KEY).select(
        *KEY, "doc_id", *DIMENSIONS, "n_tokens", "weight", "rate", (unit_uniform(seed, ["doc_id", "n_tokens"]) < F.col("rate")).alias("kept")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The sampled documents, with all columns."""
    keyed = with_row_key(docs)
    return without_rows(keyed, mixture_report(docs).where(~F.col("kept")))

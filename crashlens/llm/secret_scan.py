"""Secrets in texts: known forms by pattern, others by how random they look.

Two first-order Markov models of characters, one of random strings and one of
ordinary identifiers, are trained from labelled samples.  A long token that
matches no known form is a secret if its log-likelihood ratio between the two
exceeds a bound.  Everything runs as built-in expressions on one row at a time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.rows import let, saved, words_of

#: Kinds in the order in which spans with equal starts are listed: pattern, part that is measured, least length.
KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}

#: Tokens that the models judge.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

#: Least log-likelihood ratio: random tokens are taken to be rarer than ordinary ones by e to this power.
MIN_RATIO = 10.0

#: Texts that the samples of ordinary identifiers are taken from.
TRAINING_TEXTS = 1000

CODES = 128


def labelled_samples(docs: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """Labelled tokens (``token``, ``random``) made from ``texts`` different texts picked by a hash.

    Ordinary identifiers are neighbouring words, joined as programs and
    addresses join them; long numbers and ruled lines count as ordinary too.
    Random strings are digests, written in three alphabets.
    """
    hashed = docs.where("text is not null").select("text", F.xxhash64("text").alias("hash"))
    # Only hashes are shuffled to find the copies, and then the texts that were picked.
    least = saved(hashed.select("hash").distinct().orderBy("hash").limit(texts))
    picked = saved(hashed.join(F.broadcast(least), "hash", "left_semi").distinct().orderBy("hash", "text").limit(texts).select("text"))
    words = F.filter(words_of(F.regexp_replace("text", r"[^A-Za-z0-9\s]", "")), lambda w: F.length(w) > 1)
    joined = lambda w: F.transform(
        F.slice(w, 2, F.greatest(F.size(w), F.lit(1))),
        lambda x, i: F.when(i % 4 == 0, F.concat(F.get(w, i), F.initcap(x))).otherwise(
            F.concat(F.get(w, i), F.substring(F.lit("_-/"), i % 4, F.lit(1)), x)
        ),
    )
    ordinary = picked.select(F.explode(let(words, joined)).alias("token"), F.lit(False).alias("random"))
    digest = lambda i: F.sha2(F.concat(F.lit(str(i)), "text"), 256)
    plain = F.regexp_replace(F.base64(F.unhex(digest(1))), "[+/=]", "")
    number = F.regexp_replace(digest(4), "[a-f]", "")
    ruled = [F.lit(mark * 30) for mark in "-_=/+"]
    usual = picked.select(F.explode(F.array(number, *ruled)), F.lit(False))
    written = [F.base64(F.unhex(digest(0))), plain, F.upper(plain), F.base64(F.unhex(digest(2))), digest(3)]
    return ordinary.union(usual).union(picked.select(F.explode(F.array(*written)), F.lit(True)))


def train(samples: DataFrame) -> list[float]:
    """The log ratio of every character's probability after every other, random over ordinary.

    Counts are smoothed by one, so an empty sample makes all characters
    equally likely.  At most two counts per pair of characters reach the driver.
    """
    pairs = F.transform(
        F.sequence(F.lit(1), F.length("token") - 1),
        lambda i: F.ascii(F.substring("token", i, F.lit(1))) * CODES + F.ascii(F.substring("token", i + 1, F.lit(1))),
    )
    pairs = samples.where(F.length("token") > 1).select("random", F.explode(pairs).alias("pair"))
    counts = {False: [1.0] * CODES**2, True: [1.0] * CODES**2}
    for row in pairs.where(F.col("pair").between(0, CODES**2 - 1)).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    sums = {label: [sum(c[a * CODES : (a + 1) * CODES]) for a in range(CODES)] for label, c in counts.items()}
    return [
        math.log(counts[True][p] / sums[True][p // CODES]) - math.log(counts[False][p] / sums[False][p // CODES])
        for p in range(CODES**2)
    ]


def log_ratio(token: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of an ASCII token under the two models."""
    weights = F.split(F.lit(",".join(f"{w:.4f}" for w in model)), ",").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    pairs = lambda c: F.transform(F.sequence(F.lit(1), F.size(c) - 1), lambda i: F.get(c, i - 1) * CODES + F.get(c, i))
    add = lambda total, pair: total + F.coalesce(F.get(weights, pair), F.lit(0.0))
    return F.aggregate(let(codes, pairs), F.lit(0.0), add)


def _spans(text: Column, kind: int, pattern: str, holds) -> Column:
    """Start, kind and end of all matches that hold, in code points.

    The pieces between the matches give the positions.
    """
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def placed(hits: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["piece"])
            hit = F.coalesce(x["hit"], F.lit(""))
            end = start + F.length(hit)
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
            new = F.when(holds(hit), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
            return F.struct(end.alias("at"), new.alias("spans"))

        pieces = F.arrays_zip(F.split(text, pattern).alias("piece"), hits.alias("hit"))
        begin = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.when(F.exists(hits, holds), F.aggregate(pieces, begin, step, lambda s: s["spans"])).otherwise(none)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, [*KINDS, "random"]))
    each = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
    return F.array_join(each, ",")


def secret_report(docs: DataFrame, model: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """One row per document with the secrets in its text.

    ``spans`` lists kind:start:end of all secrets in code points, ends
    exclusive, ordered by start and kind; ``base_sha256`` is the digest of the
    same list without those that only the models found.  Null counts as an
    empty text, repeated rows get one row each, and an empty table gives an
    empty one.  Only ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))

    def long_enough(pattern: str, group: int, least: int):
        if group == 0:
            return lambda hit: F.length(hit) >= least
        return lambda hit: F.length(F.regexp_extract(hit, pattern, group)) >= least

    known = [_spans(text, i, p, long_enough(p, g, n)) for i, (p, g, n) in enumerate(KINDS.values())]
    random = _spans(text, len(KINDS), TOKEN, lambda hit: (F.length(hit) >= 20) & (log_ratio(hit, model) > min_ratio))
    found = docs.select("doc_id", *[k.alias(f"n_{name}") for name, k in zip(KINDS, known)], random.alias("random"))
    sizes = [F.size(f"n_{name}").cast("bigint").alias(f"n_{name}") for name in KINDS]

    def told(base: Column) -> Column:
        new = F.filter("random", lambda r: ~F.exists(base, lambda b: (b["start"] < r["end"]) & (r["start"] < b["end"])))
        return F.struct(
            F.sha2(_written(base), 256).alias("base_sha256"),
            _written(F.concat(base, new)).alias("spans"),
            F.size(new).cast("bigint").alias("n_random"),
        )

    base = F.concat(*[F.col(f"n_{name}") for name in KINDS])
    return found.select("doc_id", *sizes, let(base, told).alias("told")).select("doc_id", *[f"n_{k}" for k in KINDS], "told.*")

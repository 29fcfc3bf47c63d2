"""Document quality by hierarchical empirical Bayes.

A logistic classifier, trained on labelled documents, gives each document a
probability from its own text.  Sites and the sections below them get
posteriors from the mean evidence of their documents: a section with few
documents is drawn towards its site, and a small site towards the corpus.  How
strongly follows from how much sites and sections really differ.  The final
probability joins the document's evidence with its section's posterior.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.rows import KEY, saved, with_row_key
from crashlens.operators.relational import join_lookup

#: Byte values that the features count, by kind.
KINDS = {
    "upper": range(65, 91),
    "lower": range(97, 123),
    "digit": range(48, 58),
    "other_language": range(128, 256),
    "stop": b".,;:",
    "emphasis": b"!?",
    "markup": b"#*$%&<>{}\\^~=_",
    "separator": b"|/",
    "line": b"\n",
}

#: Weight of the site evidence is bounded: no prior is worth more documents than this.
MAX_STRENGTH = 1e6


def features(text: bytes) -> list[float]:
    """Shares of kinds of characters, and how much words and lines repeat."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = [float(counts[list(k)].sum()) / max(1, len(text)) for k in KINDS.values()]
    words, lines = text.split(), text.split(b"\n")
    sizes = [
        math.log1p(len(words)),
        len(text) / (len(words) + 1),
        len(set(words)) / math.sqrt(len(words) + 1),
        len({*words[::2]} & {*words[1::2]}) / (len(words) + 1),
        len(set(lines)) / len(lines),
    ]
    return shares + sizes


def features_of(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.list_(pa.float64()))

    return measured(text)


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def evidence(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows with ``evidence``: the classifier's probability that a document is good.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a null
    are passed over.  With labels of one kind or none, every document gets
    their smoothed mean.
    """
    known = labels.select("doc_id", F.col("quality").cast("double").alias("label")).dropna().distinct()
    taught = saved(rows.join(known, "doc_id").select("label", array_to_vector("features").alias("vector")))
    good, total = taught.agg(F.sum("label"), F.count("label")).first()
    if not total or good in (0, total):
        return rows.withColumn("evidence", F.lit(((good or 0) + 1) / (total + 2)))
    model = LogisticRegression(featuresCol="vector", labelCol="label", regParam=1e-3, maxIter=60).fit(taught)
    score = F.lit(float(model.intercept))
    for i, weight in enumerate(model.coefficients.tolist()):
        score = score + F.get("features", F.lit(i)) * weight
    return rows.withColumn("evidence", F.least(F.greatest(1 / (1 + F.exp(-score)), F.lit(1e-6)), F.lit(1 - 1e-6)))


def strength(groups: DataFrame, parent: str) -> float:
    """How many documents the parent's posterior is worth to a group, by the method of moments.

    Compares the spread of the groups' means around their parents with the
    spread that groups of their size would show if they did not differ.
    """
    n, mean = F.col("n"), F.col("total") / F.col("n")
    chance = F.col("squares") / n - mean * mean
    row = groups.where("n > 1").agg(
        F.sum(n * F.pow(mean - F.col(parent), 2) - chance * n / (n - 1)), F.sum(n), F.sum(chance * n)
    ).first()
    if not row[1]:
        return 1.0
    between, within = (row[0] or 0.0) / row[1], (row[2] or 0.0) / row[1]
    return min(MAX_STRENGTH, max(1.0, within / between)) if between > 0 else MAX_STRENGTH


def posteriors(rows: DataFrame) -> tuple[DataFrame, float]:
    """The posterior of every section (``site``, ``section``) and the mean of the corpus."""
    sums = lambda df, *by: df.groupBy(*by).agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    own = F.col("evidence")
    each = rows.select("site", "section", F.lit(1).alias("n"), own.alias("total"), (own * own).alias("squares"))
    sections = saved(sums(each, "site", "section"))
    sites = sums(sections, "site")
    n, total = sites.agg(F.sum("n"), F.sum("total")).first()
    overall = total / n if n else 0.5
    sites = sites.withColumn("corpus", F.lit(overall))
    prior = strength(sites, "corpus")
    sites = sites.select("site", ((F.col("total") + prior * overall) / (F.col("n") + prior)).alias("site_quality"))
    sections = saved(sections.join(sites, "site"))
    prior = strength(sections, "site_quality")
    found = (F.col("total") + prior * F.col("site_quality")) / (F.col("n") + prior)
    return sections.select("site", "section", "site_quality", found.alias("section_quality")), overall


def quality_report(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang") -> DataFrame:
    """One row per document with its evidence, the posteriors above it, its probability and whether it is kept.

    Documents are kept from a probability of one half.  Null sites and sections
    are groups of their own, a null text counts as empty, and repeated rows
    count each.  An empty table gives an empty one.
    """
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(""))
    rows = with_row_key(docs).select(
        *KEY, "doc_id", name(site).alias("site"), name(section).alias("section"), features_of(F.col("text")).alias("features")
    )
    rows = evidence(saved(rows), labels).drop("features")
    groups, overall = posteriors(rows)
    odds = log_odds(F.col("evidence")) + log_odds(F.col("section_quality")) - log_odds(F.lit(overall))
    joined = join_lookup(rows, groups, ["site", "section"], KEY).withColumn("quality", 1 / (1 + F.exp(-odds)))
    back = lambda c: F.when(F.col(c) != "", F.substring(c, 2, 1 << 30)).alias(c)
    return joined.select(
        "doc_id", back("site"), back("section"), "evidence", "site_quality", "section_quality", "quality",
        (F.col("quality") >= 0.5).alias("kept"),
    )

"""Line-first cleaning: drop bad lines, then documents that lose too much of their text.

Every line is held against three rules, for punctuation, navigation and
boilerplate.  Lines that break one are removed, and a document goes when the
removed lines held more than ``max_lost`` of its text, or when it is too short
or repeats itself.  All of it is built-in expressions on one row at a time: no
shuffle, and no text leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.rows import SPACE, WORD_CHAR, let, words_of

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Characters of markup and decoration, and marks of emphasis set twice or more.
SYMBOLS = r"[#*$%&|<>]"
NOISE = r"[#*$%&|<>{}\\^~=_]|[!?]{2,}"

#: Separators between the entries of a menu or a trail of links.
SEPARATORS = r" [|»›>·•/] "

#: Lines that consist of these entries alone are navigation.
MENU_ENTRIES = (
    r"(?i)^\W*((home|about( us)?|contact( us)?|site ?map|log ?in|sign (in|up)|register|search|menu|next|previous"
    r"|back to top|skip to (main )?content|read more|share|print|startseite|kontakt|impressum|accueil|inicio)\W*)+$"
)

#: Phrases of legal notices, consent banners and placeholders.
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|terms of (use|service)|cookie(s| policy)|enable javascript"
    r"|lorem ipsum|subscribe to our newsletter|alle rechte vorbehalten|tous droits réservés"
    r"|todos los derechos reservados"
)

#: Boilerplate stands in short lines; a longer line that mentions a phrase is prose about it.
BOILERPLATE_CHARS = 300

#: A line of this many words without any punctuation is a list of keywords.
UNPUNCTUATED_WORDS = 40


def bad_line(line: Column) -> Column:
    """Whether a line breaks the punctuation, the navigation or the boilerplate rule.

    Lines without a word break none.
    """
    chars = F.length(line)
    noise = chars - F.length(F.regexp_replace(line, NOISE, ""))
    gaps = chars - F.length(F.regexp_replace(line, SEPARATORS, "  "))
    long = chars > 2 * UNPUNCTUATED_WORDS
    keywords = long & ~line.rlike(r"[.,;:!?…。，！？]") & (F.size(F.split(line, SPACE + "+")) >= UNPUNCTUATED_WORDS)
    punctuation = (noise * 10 > chars) | keywords
    navigation = ((gaps >= 3) & (gaps * 25 > chars)) | ((chars <= BOILERPLATE_CHARS) & line.rlike(MENU_ENTRIES))
    boilerplate = (chars <= BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)
    return line.rlike(WORD_CHAR) & (punctuation | navigation | boilerplate)


def repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that the text holds twice or more.

    Windows are compared by a 64-bit hash, sorted so that equal ones are neighbours.
    """

    def covered(ordered: Column) -> Column:
        same = lambda x, k: F.get(ordered, k - 1)["h"].eqNullSafe(x["h"]) | F.get(ordered, k + 1)["h"].eqNullSafe(x["h"])
        starts = F.filter(ordered, same)
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, covered))

    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(let(windows(w), count))).cast("bigint")


def judge(text: Column, max_lost: float = 0.5) -> Column:
    """The measures, the cleaned text and the verdict of a text, as one struct.

    Null counts as an empty text, which fails.  ``kept`` is false if the text
    has fewer than 50 words, if over half of its words are in repeated
    windows, or if the removed lines held more than ``max_lost`` of it.
    """
    whole = F.coalesce(text, F.lit(""))

    def measured(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        spoken = F.filter(lines, lambda x: x.rlike(WORD_CHAR))
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            (F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            let(spoken, lambda s: F.size(s) - F.size(F.array_distinct(s))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.filter(lines, lambda x: ~bad_line(x)).alias("good"),
        )

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        clean = F.array_join(m["good"], "\n")
        left = F.length(F.regexp_replace(clean, SPACE + "+", ""))
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"),
            (~failed & (left >= (1 - max_lost) * m["word_chars"])).alias("kept"),
            (m["n_lines"] - F.size(m["good"])).alias("n_removed_lines"),
            clean.alias("clean_text"),
        )

    parts = F.struct(words_of(whole).alias("words"), F.split(whole, "\n").alias("lines"))
    return let(let(parts, measured), verdict)


def quality_report(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """One row per document with its measures and verdict; repeated rows get one each.

    Reads ``doc_id`` and ``text`` and ignores other columns.  An empty table gives an empty one.
    """
    judged = docs.select("doc_id", judge(F.col("text"), max_lost).alias("verdict"))
    return judged.select("doc_id", "verdict.*").drop("clean_text")


def cleaned_documents(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """The documents that pass, with their bad lines removed and all columns kept.

    ``n_chars``, where there is such a column, is the length of the cleaned text.
    """
    # Exploding a list of one or no verdict judges every text once; a filter on the verdict would judge it again.
    verdict = F.filter(F.array(judge(F.col("text"), max_lost)), lambda v: v["kept"])
    passed = docs.select("*", F.explode(verdict).alias("verdict__"))
    clean = F.col("verdict__")["clean_text"]
    new = {"text": clean}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(clean).cast(docs.schema["n_chars"].dataType)
    return passed.withColumns(new).select(*[F.col(f"`{c}`") for c in docs.columns])

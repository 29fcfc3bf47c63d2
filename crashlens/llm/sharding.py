"""Shards of equal size that keep linked documents together, by balanced label propagation.

Documents with equal texts are one group and move as one.  Groups are linked
by the passages that they share; here, their longest line.  Every document
starts in a shard given by a hash, and every group in the shard that holds most
of it.  In each round groups move to the shard that holds most of their
neighbours, as far as it has room, until rounds no longer lower the number of
cut links.

Quotas then make the shards even.  Where more groups want a shard than it can
hold, they send the others to shards with room, the largest groups first; a
group larger than a shard fills one after the other.  Documents without links
fill the gaps, so the numbers of rows of any two shards differ by one at most.
"""

from __future__ import annotations

import json
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.rows import KEY, join_groups, let, numbered, saved, with_row_key

#: Rows that one task numbers.
BLOCK_ROWS = 20_000

#: Lines of fewer bytes do not link documents.
PASSAGE_BYTES = 50

#: Propagation ends after two rounds in a row that lower the number of cut links by less than this share.
MIN_GAIN = 0.01

#: How far shards may exceed their room while labels spread; quotas even them out afterwards.
SLACK = 0.05

#: A shard is crowded if it lets in at most this share of the groups that want to enter.
CROWDED = 0.2

#: Groups number ``first`` to ``last`` of one label and size, and the shards of their rows up to each number.
QUOTA = "label: int, copies: bigint, first: bigint, last: bigint, parts: array<struct<upto: bigint, to: int>>"


def _each(values: list, shard: str = "shard") -> Column:
    """The entry of a list with one value per shard that belongs to the row's shard."""
    return F.get(F.array(*[F.lit(v) for v in values]), F.col(shard))


def quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, int, int, list[tuple[int, int]]]]:
    """Which groups go where, from the number of groups of every label and size (``copies``).

    A group is split only if no shard has room for all of it, and then fills
    the emptiest shards.  Each such split fills a shard, so there are fewer of
    them than shards.  ``room`` must hold all groups.
    """
    room, plan = list(room), []
    labels: dict[int, list[int]] = {}
    for label, copies in sorted(wanted):
        labels.setdefault(copies, []).append(label)
    for copies in sorted(labels, reverse=True):
        rest = []
        for label in labels[copies]:
            n = wanted[label, copies]
            stay = min(n, room[label] // copies)
            room[label] -= stay * copies
            if stay:
                plan.append((label, copies, 0, stay, [(copies, label)]))
            if stay < n:
                rest.append((label, stay, n))
        for label, first, n in rest:
            while first < n:
                to = max(range(len(room)), key=room.__getitem__)
                fit = min(n - first, room[to] // copies)
                parts, upto = [(copies, to)], 0
                if fit:
                    room[to] -= fit * copies
                else:
                    fit, parts = 1, []
                    while upto < copies:
                        left = copies - upto
                        # The last piece takes the tightest shard that holds it.
                        holds = [s for s, r in enumerate(room) if r >= left]
                        to = min(holds, key=room.__getitem__) if holds else max(range(len(room)), key=room.__getitem__)
                        upto += min(left, room[to])
                        room[to] -= min(left, room[to])
                        parts.append((upto, to))
                plan.append((label, copies, first, first + fit, parts))
                first += fit
    return plan


def room_left(room: list[int], plan: list[tuple]) -> list[int]:
    """What the groups of a plan leave of every shard's room."""
    left = list(room)
    for _, _, first, last, parts in plan:
        before = 0
        for upto, to in parts:
            left[to] -= (last - first) * (upto - before)
            before = upto
    return left


def accepted(moves: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """The share of the rows wanting each shard that can enter it.

    ``moves`` has the rows by the shard they are in and the one they want, which
    may be the same.  Rows that leave a shard make room in it, but only as many
    as get into theirs, so shares are lowered until they fit each other.
    """
    shards = range(len(room))
    load = [sum(n for (a, _), n in moves.items() if a == s) for s in shards]
    into = [sum(n for (a, b), n in moves.items() if b == s != a) for s in shards]
    shares, change = [1.0 for _ in shards], 1.0
    while change > 1e-4:
        left = [sum(n * shares[b] for (a, b), n in moves.items() if a == s != b) for s in shards]
        fits = [max(0.0, room[s] - load[s] + left[s]) / into[s] if into[s] else 1.0 for s in shards]
        lower = [min(x, y) for x, y in zip(shares, fits)]
        shares, change = lower, max(x - y for x, y in zip(shares, lower))
    return shares


def propagate(groups: DataFrame, links: DataFrame, room: list[int]) -> DataFrame:
    """The groups (``digest``, ``copies``, ``label``) with the labels they have once moving no longer pays.

    ``links`` has the passages (``passage``) of each group, without repeats.
    Groups that share one are linked, and all neighbours through one passage
    together weigh as much as those through any other.  A row's links are cut by
    the share of its neighbours that are in other shards.  Half of the groups
    that want to move may do so in a round, so neighbours do not just swap places.
    """
    shards = range(len(room))
    room = [int(r * (1 + SLACK)) for r in room]
    labels = best = groups
    least, idle_rounds, shares = float("inf"), 0, [1.0 for _ in shards]
    for turn in count():
        members = saved(links.join(labels, "digest"))
        here = [F.sum(F.when(F.col("label") == s, F.col("copies")).otherwise(0)).cast("double").alias(f"n{s}") for s in shards]
        sizes = [F.count(F.lit(1)).alias("members"), F.sum("copies").alias("total")]
        passages = saved(members.groupBy("passage").agg(*sizes, *here))
        together = sum((F.col(f"n{s}") * F.col(f"n{s}") for s in shards), F.lit(0.0))
        cut = passages.agg(F.sum(F.col("total") - together / F.col("total"))).first()[0] or 0.0
        idle_rounds = 0 if cut < least * (1 - MIN_GAIN) else idle_rounds + 1
        if cut < least:
            least, best = cut, labels
        if idle_rounds > 1 or not cut:
            return best
        near = join_groups(members, passages, ["passage"], "members")
        others = [F.col(f"n{s}") - F.when(F.col("label") == s, F.col("copies")).otherwise(0) for s in shards]
        pulls = near.groupBy("digest", "copies", "label").agg(*[F.sum(others[s] / F.col("total")).alias(f"n{s}") for s in shards])
        load = dict(labels.groupBy("label").agg(F.sum("copies")).collect())
        # A shard that let hardly anyone in is left out for a round, so groups try their next best.
        enters = [shares[s] > CROWDED or room[s] - load.get(s, 0) > room[s] * CROWDED / 10 for s in shards]
        pull = [
            F.when(
                F.lit(enters[s]) | (F.col("label") == s),
                F.struct(F.col(f"n{s}").alias("n"), (F.col("label") == s).alias("stays"), F.lit(s).alias("to")),
            )
            for s in shards
        ]
        best_pull = F.array_max(F.array_compact(F.array(*pull)))
        wishes = saved(pulls.select("digest", "copies", "label", best_pull["to"].alias("to")))
        moves = {(r["label"], r["to"]): r["n"] for r in wishes.groupBy("label", "to").agg(F.sum("copies").alias("n")).collect()}
        alone = labels.join(wishes.select("digest"), "digest", "left_anti")
        for label, n in alone.groupBy("label").agg(F.sum("copies")).collect():
            moves[label, label] = moves.get((label, label), 0) + n
        shares = accepted(moves, room)
        drawn = F.pmod(F.xxhash64("digest", F.lit(turn)), F.lit(1_000_000)) / 500_000
        moved = wishes.select("digest", "copies", F.when(drawn < _each(shares, "to"), F.col("to")).otherwise(F.col("label")).alias("label"))
        labels = saved(moved.unionByName(alone.select("digest", "copies", "label")))


def place_groups(rows: DataFrame, room: list[int], block: Column) -> DataFrame:
    """Every group (``digest``) with its number of rows (``copies``) and the shards they go to (``parts``).

    ``rows`` have a ``digest``, a ``passage`` or null, and the ``shard`` that
    they start in.  Groups of one row without links have no ``parts``.
    """
    held = rows.groupBy("digest", "shard").agg(F.count(F.lit(1)).alias("n"), F.min("passage").alias("passage"))
    most = F.max(F.struct("n", F.xxhash64("digest", "shard"), "shard"))["shard"]
    groups = saved(held.groupBy("digest").agg(F.sum("n").alias("copies"), most.alias("label"), F.min("passage").alias("passage")))
    shared = groups.where("passage IS NOT NULL").groupBy("passage").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    links = saved(groups.select("digest", "passage").join(shared.select("passage"), "passage", "left_semi"))
    tied = groups.join(links.select("digest", F.lit(True).alias("tied")), "digest", "left").drop("passage")
    tied = saved(tied.withColumn("tied", (F.col("copies") > 1) | F.col("tied").isNotNull()))

    def wanted(found: DataFrame) -> dict[tuple[int, int], int]:
        return {(r["label"], r["copies"]): r["count"] for r in found.groupBy("label", "copies").count().collect()}

    linked = tied.where("tied").drop("tied")
    # Groups that no shard can hold take theirs first, and do not move.
    huge = F.col("copies") > max(room)
    left = room_left(room, quotas(wanted(linked.where(huge)), room))
    linked = saved(propagate(linked.where(~huge), links, left).unionByName(linked.where(huge)))
    fields = ("label", "copies", "first", "last", "parts")
    plan = [dict(zip(fields, q)) | {"parts": [{"upto": u, "to": t} for u, t in q[4]]} for q in quotas(wanted(linked), room)]
    plan = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), f"array<struct<{QUOTA}>>")))
    nth = numbered(linked, ["label", "copies"], block, [F.col("digest")], "nth")
    placed = nth.join(F.broadcast(plan), ["label", "copies"]).where(F.col("nth").between(F.col("first"), F.col("last") - 1))
    alone = tied.where("NOT tied").withColumn("parts", F.lit(None).cast("array<struct<upto: bigint, to: int>>"))
    return placed.select("digest", "copies", "parts").union(alone.select("digest", "copies", "parts"))


def longest_line(text: Column) -> Column:
    """A hash of the longest line of a text; null if it has fewer than PASSAGE_BYTES."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(F.octet_length(x).alias("size"), F.xxhash64(x).alias("line")))
    return let(F.array_max(lines), lambda x: F.when(x["size"] >= PASSAGE_BYTES, x["line"]))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document with its size, checksum, shard and gapless place in it.

    Null counts as an empty text.  Repeated rows are linked documents like any
    others, and get a place each.  An empty table gives an empty one.  Only
    ``doc_id`` and ``text`` are read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        with_row_key(docs).select(
            *KEY,
            "doc_id",
            (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            longest_line(text).alias("passage"),
            F.pmod(F.xxhash64(*KEY), F.lit(shards)).cast("int").alias("shard"),
        )
    )
    total = rows.count()
    room = [total // shards + (s < total % shards) for s in range(shards)]
    block, group_block = (F.pmod(F.xxhash64(*k), F.lit(total // BLOCK_ROWS + 1)) for k in (KEY, ["digest"]))

    groups = saved(place_groups(rows, room, group_block))
    homes = saved(join_groups(rows.select(*KEY, "digest"), groups, ["digest"], "copies"))
    whole = homes.where(F.size("parts") == 1).select(*KEY, F.col("parts")[0]["to"].alias("shard"))
    split = numbered(homes.where(F.size("parts") > 1), ["digest"], block, [F.col(k) for k in KEY], "place")
    part = F.filter("parts", lambda p: p["upto"] > F.col("place"))[0]
    linked = saved(whole.union(split.select(*KEY, part["to"].alias("shard"))))
    placed = saved(numbered(linked, ["shard"], block, [F.col(k) for k in KEY], "slot"))

    # Rows without links share out what is left of every shard's room.
    counts = dict(placed.groupBy("shard").count().collect())
    held = [counts.get(s, 0) for s in range(shards)]
    starts = [sum(room[:s]) - sum(held[:s]) for s in range(shards)]
    loose = numbered(homes.where("parts IS NULL").select(*KEY), [], block, [F.col(k) for k in KEY], "place")
    open_shards = [s for s in range(shards) if room[s] > held[s]]
    begun = F.array(*[F.lit(starts[s]).cast("bigint") for s in open_shards]).cast("array<bigint>")
    nth = F.size(F.filter(begun, lambda x: x <= F.col("place"))) - 1
    loose = loose.withColumn("shard", F.get(F.array(*map(F.lit, open_shards)).cast("array<int>"), nth))
    loose = loose.withColumn("slot", F.col("place") - _each(starts) + _each(held)).select(*KEY, "shard", "slot")
    return (
        rows.drop("shard", "digest", "passage")
        .join(placed.select(*KEY, "shard", "slot").union(loose), list(KEY))
        .select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("bigint").alias("slot"))
    )

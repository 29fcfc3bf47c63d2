"""Where and when incidents need help or prevention: emergency units, conflicts, double reports, road stretches.

All plans take tables of incidents with each incident once.  Locality and party
labels that differ only in case or outer white space count as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.parse import sum_whole, to_count
from crashlens.functions.text import fold_label, strip_space
from crashlens.operators.blocks import MINUTE, in_blocks, microseconds
from crashlens.operators.components import connected_groups
from crashlens.session import run_dir

#: Kind, number, crossing and plate of an address, and whether it lies in the south.
ADDRESS = r"(?i)^(CL|KR|AV|DG|TV|AK) ([0-9]{1,4}) # ([0-9]{1,4})-[0-9]{1,4}(?![0-9])( SUR(?![\p{L}\p{N}_]))?"


def emergency_unit_demand(incidents: DataFrame, service_minutes: int = 60, coverage: int = 95) -> DataFrame:
    """Units that each locality needs by hour of day, so that ``coverage`` percent of its incidents find a free one.

    An incident keeps a unit busy for ``service_minutes``.  Its load is the
    number of units busy when it happens, its own included.
    """
    service = service_minutes * MINUTE
    known = incidents.where(F.col("occurred_at").isNotNull() & F.col("locality").isNotNull())
    moments = known.groupBy(
        fold_label(F.col("locality")).alias("locality"), microseconds("occurred_at").alias("at"), F.hour("occurred_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"))
    busy = Window.partitionBy("locality", "block").orderBy("at").rangeBetween(1 - service, 0)
    blocks = in_blocks(moments, "at", service, length=24 * service)
    loads = blocks.withColumn("load", F.sum("n").over(busy)).where(~F.col("carried"))
    # From here on there is one row per locality, hour of day and load.
    counts = loads.groupBy("locality", "hour", "load").agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("locality", "hour").orderBy("load")
    total = F.sum("n").over(Window.partitionBy("locality", "hour"))
    covered = F.sum("n").over(upto) * 100 >= total * coverage
    return (
        counts.withColumn("covered", covered)
        .groupBy("locality", "hour")
        .agg(
            F.sum("n").alias("incident_count"),
            F.max("load").alias("peak_load"),
            F.min(F.when(F.col("covered"), F.col("load"))).alias("units_needed"),
        )
    )


def _party_types(incidents: DataFrame, *keep: str) -> DataFrame:
    """One row per party of an incident with its type; null and blank types are left out."""
    parties = incidents.select("incident_code", *keep, F.explode("parties").alias("p"))
    typed = parties.select("incident_code", *keep, fold_label(F.col("p.party_type")).alias("party"), F.col("p.quantity").alias("quantity"))
    return typed.where(F.col("party") != "")


def party_conflicts(incidents: DataFrame) -> DataFrame:
    """Pairs of party types that meet in incidents of a type, and how much more often than chance (``lift``).

    Incidents are first counted by the set of types that take part, so pairs
    are formed once per set and not per incident.
    """
    units = (
        _party_types(incidents.where(F.col("incident_type").isNotNull()), "incident_type")
        .select("incident_code", "incident_type", "party", to_count(F.col("quantity")).alias("units"))
        .groupBy("incident_code", "incident_type", "party")
        .agg(sum_whole("units").alias("units"))
        .where(F.col("units") >= 1)
    )
    taking_part = F.sort_array(F.collect_list(F.struct("party", (F.col("units") >= 2).alias("several"))))
    sets = units.groupBy("incident_code", "incident_type").agg(taking_part.alias("types"))
    sets = sets.groupBy("incident_type", "types").agg(F.count(F.lit(1)).alias("n"))
    one = sets.select("*", F.explode("types").alias("a"))
    pairs = one.select("incident_type", "n", "a", F.explode("types").alias("b"))
    meets = (F.col("a.party") < F.col("b.party")) | ((F.col("a.party") == F.col("b.party")) & F.col("a.several"))
    found = pairs.where(meets).groupBy("incident_type", F.col("a.party").alias("party_a"), F.col("b.party").alias("party_b"))
    found = found.agg(F.sum("n").alias("incident_count"))
    # A row per incident type, and one per incident type and party type.
    totals = sets.groupBy("incident_type").agg(F.sum("n").cast("double").alias("total"))
    having = one.groupBy("incident_type", F.col("a.party").alias("party")).agg(F.sum("n").cast("double").alias("n"))
    sides = [having.select("incident_type", F.col("party").alias(f"party_{s}"), F.col("n").alias(f"n_{s}")) for s in "ab"]
    both = found.join(totals, "incident_type").join(sides[0], ["incident_type", "party_a"]).join(sides[1], ["incident_type", "party_b"])
    lift = F.col("incident_count") * F.col("total") / (F.col("n_a") * F.col("n_b"))
    return both.select(
        "incident_type", "party_a", "party_b", "incident_count", F.when(F.col("party_a") != F.col("party_b"), lift).alias("lift")
    )


def suspected_double_reports(incidents: DataFrame, minutes: int = 10) -> DataFrame:
    """Incidents that were probably reported several times, with the first report of their group.

    Two reports are linked if locality, incident type and a party type agree and
    they are at most ``minutes`` apart.  In the order of time such reports form
    runs without a longer gap, each named after its first report.  Only runs that
    share a report are linked, so the busier the data, the fewer links there are.
    """
    reach = minutes * MINUTE
    types = F.array_distinct(F.transform("parties", lambda p: fold_label(p["party_type"])))
    reports = incidents.where(
        F.col("occurred_at").isNotNull() & F.col("locality").isNotNull() & F.col("incident_type").isNotNull()
    ).select(
        "incident_code", "occurred_at", microseconds("occurred_at").alias("at"),
        fold_label(F.col("locality")).alias("locality"), "incident_type", F.explode(types).alias("party"),
    )
    ordered = Window.partitionBy("locality", "incident_type", "party", "block").orderBy("at", "incident_code")
    first = F.coalesce(F.col("at") - F.lag("at").over(ordered) > reach, F.lit(True))
    last = F.coalesce(F.lead("at").over(ordered) - F.col("at") > reach, F.lit(True))
    runs = in_blocks(reports.where(F.col("party") != ""), "at", reach).withColumns({"first": first, "last": last})
    runs = runs.withColumn("run", F.last(F.when(F.col("first"), F.col("incident_code")), ignorenulls=True).over(ordered))
    members = runs.where(~(F.col("first") & F.col("last"))).groupBy("incident_code").agg(
        F.first("occurred_at").alias("occurred_at"), F.array_sort(F.collect_set("run")).alias("runs")
    )
    members.write.parquet(kept := run_dir(incidents.sparkSession, "reports-in-runs"))
    members = incidents.sparkSession.read.schema(members.schema).parquet(kept).withColumn("run", F.col("runs")[0])
    groups = connected_groups(members.select(F.col("run").alias("a"), F.explode("runs").alias("b")))
    members = members.join(groups.withColumnRenamed("node", "run"), "run", "left").select(
        "incident_code", "occurred_at", F.coalesce("root", "run").alias("root")
    )
    earliest = F.min(F.struct("occurred_at", "incident_code"))["incident_code"]
    sizes = members.groupBy("root").agg(earliest.alias("group_code"), F.count(F.lit(1)).alias("reports"))
    return members.join(sizes, "root").select("incident_code", "group_code", "occurred_at", "reports")


def without_double_reports(incidents: DataFrame, doubles: DataFrame) -> DataFrame:
    """The incidents with only the first report of every group in ``doubles``."""
    later = doubles.where(F.col("incident_code") != F.col("group_code")).select("incident_code")
    return incidents.join(later, "incident_code", "left_anti")


def located(rows: DataFrame) -> DataFrame:
    """Export rows with the ``road`` and the number of the ``crossing`` in their address; both null if it is unreadable."""
    address = strip_space(F.col("address"))

    def part(group: int) -> Column:
        return F.regexp_extract(address, ADDRESS, group)

    south = F.when(part(4) != "", F.lit(" SUR")).otherwise(F.lit(""))
    road = F.concat(F.upper(part(1)), F.lit(" "), part(2).cast("int").cast("string"), south)
    readable = address.rlike(ADDRESS)
    return rows.select("*", F.when(readable, road).alias("road"), F.when(readable, part(3).cast("int")).alias("crossing"))


def dangerous_road_stretches(rows: DataFrame, length: int = 10) -> DataFrame:
    """The ``length`` consecutive crossing numbers of every road with the most incidents.

    ``rows`` come from ``located``.  Rows that repeat an incident at the same
    crossing count once.  A road has at most 10,000 crossing numbers.
    """
    incidents = rows.where(F.col("road").isNotNull() & F.col("incident_code").isNotNull())
    crossings = incidents.select("incident_code", "road", "crossing").distinct().groupBy("road", "crossing").agg(F.count(F.lit(1)).alias("n"))
    ahead = Window.partitionBy("road").orderBy("crossing").rangeBetween(0, length - 1)
    best = F.max(F.struct("stretch", (-F.col("crossing")).alias("nearness")))
    found = crossings.withColumn("stretch", F.sum("n").over(ahead)).groupBy("road").agg(F.sum("n").alias("incident_count"), best.alias("best"))
    return found.select(
        "road", "incident_count", (-F.col("best.nearness")).cast("int").alias("stretch_start"), F.col("best.stretch").alias("stretch_count")
    )

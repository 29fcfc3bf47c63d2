"""Landed export files: header layouts, column roles and line parsing.

Export files arrive as one row per physical line (``file_id, line_no,
line``).  Every file carries its own header on line 1, with its own
separator, spelling of column names and number of party slots.  Parsing is
split in two steps:

1. ``file_layouts`` reads only the header lines and resolves, per file, the
   separator and which position holds each role (date, time, locality,
   weather, party types, quantities).  It is one small row per file.
2. ``parse_lines`` joins every data line to its file's layout (broadcast when
   the layout table is small, salted otherwise) and splits it into fields,
   classifying it as accepted or skipped with a reason.

Both steps are plain column expressions, so the work is spread over the
executors by the input partitioning and no file is ever read by one task as
a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.parse import split_fields
from crashlens.functions.text import fold_name, null_token, strip_bom, strip_cr, strip_space
from crashlens.operators.relational import join_lookup

LINE_SCHEMA = "file_id bigint, line_no bigint, line string"
FILE_SCHEMA = "file_id bigint, file_name string, landed_at timestamp_ntz"

INGEST_COLUMNS = [
    "file_id",
    "line_no",
    "incident_date",
    "incident_time",
    "locality",
    "weather",
    "party_types",
    "quantities",
]

# Role names as they appear in column_roles.
DATE, TIME, LOCALITY, QUANTITY, PARTY_TYPE, WEATHER = (
    "date",
    "time",
    "locality",
    "quantity",
    "party_type",
    "weather",
)

# Headers of the incident's code, type and address.
CODE_HEADER, KIND_HEADER, ADDRESS_HEADER = "codigo incidente", "tipo incidente", "direccion"

# Skip reasons, checked in this order.
BLANK, REPEATED_HEADER, TOO_MANY_FIELDS = "blank", "repeated_header", "too_many_fields"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The export line table (``file_id, line_no, line``) at ``path``.

    Parsing a line costs far more than reading it, so when the scan yields
    fewer partitions than the session runs tasks in parallel (a few large
    row groups), the lines are spread by their unique key first.  A large
    input already scans into many partitions and is left as it is.
    """
    lines = spark.read.parquet(path).select("file_id", "line_no", "line")
    return spread(lines, ["file_id", "line_no"])


# Stored bytes of export lines per parsing task when a small input is spread.
SPREAD_BYTES = 256 * 1024


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` by unique ``keys`` when it scans into too few partitions.

    The target is one task per ``SPREAD_BYTES`` of stored input, at most the
    session's task slots, so a small input on a large cluster does not turn
    into thousands of tiny tasks.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    current = df.rdd.getNumPartitions()
    if current >= slots:
        return df
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    target = min(slots, max(current, -(-size // SPREAD_BYTES)))
    return df.repartition(target, *keys) if target > current else df


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """The landed-file table (``file_id, file_name, landed_at``) at ``path``."""
    return spark.read.parquet(path).select("file_id", "file_name", "landed_at")


def clean_line(line: Column) -> Column:
    """A physical line without its leading byte-order mark and trailing CR."""
    return strip_cr(strip_bom(line))


def separator_of(header: Column) -> Column:
    """';' if the header line contains one, else ','."""
    return F.when(F.instr(header, ";") > 0, F.lit(";")).otherwise(F.lit(","))


def _roles(folded: Column) -> Column:
    """Role of every header name, from the names folded to lower case without accents."""
    strict_type = F.exists(folded, lambda n: n.contains("tipo implic"))
    weather_like = F.transform(
        folded, lambda n: n.contains("clima") | n.contains("condicion") | n.contains("weather")
    )
    first_weather = F.array_position(weather_like, True)

    def role(n: Column, i: Column) -> Column:
        is_type = n.contains("tipo implic") | (
            ~strict_type & n.startswith("tipo") & n.contains("implic")
        )
        return (
            F.when(n == "fecha incidente", F.lit(DATE))
            .when(n == "hora", F.lit(TIME))
            .when(n == "localidad", F.lit(LOCALITY))
            .when(n.startswith("cant"), F.lit(QUANTITY))
            .when(is_type, F.lit(PARTY_TYPE))
            .when(i + 1 == first_weather, F.lit(WEATHER))
        )

    return F.transform(folded, role)


def _overridden(names: Column, roles: Column, overrides: dict[str, str]) -> Column:
    """Roles with the caller's names first: where a file has such names for a role, only those columns take it."""
    given = F.transform(names, lambda n: F.coalesce(*(F.when(n == fold_name(F.lit(k)), F.lit(v)) for k, v in overrides.items())))
    return F.zip_with(
        given, roles, lambda g, r: F.coalesce(g, F.when(~F.array_contains(F.array_compact(given), r), r))
    )


def _positions(roles: Column, role: str) -> Column:
    """1-based positions of the columns with ``role``, in column order."""
    idx = F.sequence(F.lit(1), F.size(roles))
    return F.filter(idx, lambda i: F.element_at(roles, i) == F.lit(role))


def _first(roles: Column, role: str) -> Column:
    pos = F.array_position(roles, role).cast("int")
    return F.when(pos > 0, pos)


def file_layouts(lines: DataFrame, overrides: dict[str, str] | None = None) -> DataFrame:
    """One row per file with a header line: separator, header names and role positions.

    ``overrides`` gives the roles of header names that the usual rules do not
    know; case and accents do not matter.

    Columns: file_id, separator, names (headers without BOM and surrounding
    white space), roles (role per position, null if none), column_count,
    date_pos, time_pos, locality_pos, weather_pos, code_pos, kind_pos and
    address_pos (the incident's code, type and address; 1-based or null),
    type_pos and qty_pos (arrays of 1-based positions, in slot order).
    """
    header = lines.where(F.col("line_no") == 1).select(
        "file_id", clean_line(F.col("line")).alias("header_line")
    )
    sep = separator_of(F.col("header_line"))
    names = F.transform(split_fields(F.col("header_line"), sep), strip_space)
    with_names = header.select("file_id", sep.alias("separator"), names.alias("names"))
    folded = F.transform(F.col("names"), fold_name)
    with_roles = with_names.withColumn("roles", _roles(folded))
    if overrides:
        with_roles = with_roles.withColumn("roles", _overridden(folded, F.col("roles"), overrides))
    r = F.col("roles")
    return with_roles.select(
        "file_id",
        "separator",
        "names",
        "roles",
        F.size("names").cast("int").alias("column_count"),
        _first(r, DATE).alias("date_pos"),
        _first(r, TIME).alias("time_pos"),
        _first(r, LOCALITY).alias("locality_pos"),
        _first(r, WEATHER).alias("weather_pos"),
        _first(folded, CODE_HEADER).alias("code_pos"),
        _first(folded, KIND_HEADER).alias("kind_pos"),
        _first(folded, ADDRESS_HEADER).alias("address_pos"),
        _positions(r, PARTY_TYPE).alias("type_pos"),
        _positions(r, QUANTITY).alias("qty_pos"),
    )


def column_roles(layouts: DataFrame) -> DataFrame:
    """One row per header field of each file: position, header, role and slot.

    slot is the 1-based order of a party-type or quantity column among the
    columns of its role; the i-th party type pairs with the i-th quantity.
    """
    exploded = layouts.select(
        "file_id",
        "type_pos",
        "qty_pos",
        F.posexplode(F.arrays_zip("names", "roles")).alias("pos0", "field"),
    )
    position = (F.col("pos0") + 1).cast("int")
    # The slot is the index of this position in the layout's role arrays,
    # so no window or shuffle is needed.
    slot = F.when(F.col("field.roles") == PARTY_TYPE, F.array_position("type_pos", position)).when(
        F.col("field.roles") == QUANTITY, F.array_position("qty_pos", position)
    )
    return exploded.select(
        "file_id",
        position.alias("position"),
        F.col("field.names").alias("header"),
        F.col("field.roles").alias("role"),
        slot.cast("int").alias("slot"),
    )


def parse_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every line after the header, split with its file's layout and classified.

    Columns: file_id, line_no, line (raw), fields (split, unquoted, raw
    text), field_count, header_fields, status (null when accepted, else
    'blank', 'repeated_header' or 'too_many_fields') and the layout columns.
    """
    data = lines.where(F.col("line_no") > 1)
    joined = join_lookup(data, layouts, ["file_id"], salt_cols=["file_id", "line_no"])
    text = clean_line(F.col("line"))
    with_fields = joined.withColumn("_text", text).withColumn(
        "fields", split_fields(F.col("_text"), F.col("separator"))
    )
    trimmed = F.transform(F.col("fields"), strip_space)
    # Compare every field with the header only when the width and the first
    # field already match, which data lines almost never do.
    maybe_header = (F.size("fields") == F.col("column_count")) & (
        strip_space(F.element_at("fields", 1)) == F.element_at("names", 1)
    )
    status = (
        F.when(F.col("_text") == "", F.lit(BLANK))
        .when(maybe_header & (trimmed == F.col("names")), F.lit(REPEATED_HEADER))
        .when(F.size("fields") > F.col("column_count"), F.lit(TOO_MANY_FIELDS))
    )
    return with_fields.withColumn("status", status).withColumn(
        "field_count", F.when(F.col("_text") != "", F.size("fields").cast("int"))
    ).withColumnRenamed("column_count", "header_fields").drop("_text")


def line_outcomes(parsed: DataFrame) -> DataFrame:
    """Every line after the header: its incident row, or why it was skipped.

    One table with the columns of ``accepted`` and ``skipped``, so that both
    come from one parse, and the incident's code, type and address.  ``reason`` is null
    for accepted lines.
    """
    values, ok = F.col("fields"), F.col("status").isNull()

    def at(pos: Column) -> Column:
        return null_token(F.try_element_at(values, pos))

    return parsed.select(
        "file_id",
        "line_no",
        F.when(ok, at(F.col("date_pos"))).alias("incident_date"),
        F.when(ok, at(F.col("time_pos"))).alias("incident_time"),
        F.when(ok, at(F.col("locality_pos"))).alias("locality"),
        F.when(ok, at(F.col("weather_pos"))).alias("weather"),
        F.when(ok, F.transform("type_pos", at)).alias("party_types"),
        F.when(ok, F.transform("qty_pos", at)).alias("quantities"),
        F.when(ok, at(F.col("code_pos"))).alias("incident_code"),
        F.when(ok, at(F.col("kind_pos"))).alias("incident_type"),
        F.when(ok, at(F.col("address_pos"))).alias("address"),
        F.col("status").alias("reason"),
        F.when(~ok, F.col("field_count")).alias("field_count"),
        F.when(~ok, F.col("header_fields").cast("int")).alias("header_fields"),
        F.when(~ok, F.col("line")).alias("line"),
    )


def accepted(outcomes: DataFrame) -> DataFrame:
    """The incident rows of the accepted lines, with the raw fields of each role.

    Missing-value tokens become null; other text is kept exactly.  Short
    lines are padded with nulls; a role the file lacks is null.
    """
    return outcomes.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)


def skipped(outcomes: DataFrame) -> DataFrame:
    """The skipped lines with the reason, for quarantine and inspection."""
    rejected = outcomes.where(F.col("reason").isNotNull())
    return rejected.select("file_id", "line_no", "reason", "field_count", "header_fields", "line")


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """``accepted`` for lines that are only parsed so far."""
    return accepted(line_outcomes(parsed))


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """``skipped`` for lines that are only parsed so far."""
    return skipped(line_outcomes(parsed))

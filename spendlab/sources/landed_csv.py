"""Loading landed CSV files: typed rows, quarantined lines and all-or-nothing loads.

Landed files arrive as a table of raw lines (stage, file_name, line_no, line),
so every line keeps its file and line number for the quarantine. Each line is
checked and split with built-in regular-expression functions, which run in the
JVM row by row with no shuffle; a load therefore scales with the number of
lines and never gathers a file in one task.

Rules, shared by the loaders and the quarantine:

* line 1 of each file is its header and is skipped; empty lines are ignored;
* a line splits on commas; a field wrapped in double quotes may hold commas,
  and a doubled quote inside it stands for one quote (RFC 4180); a line that
  cannot be split this way (for example an unbalanced quote) or that has the
  wrong number of fields is bad with reason ``field_count``;
* otherwise the first bad field from the left decides: ``bad_date`` for a date
  that is not an existing calendar day written YYYY-MM-DD, ``bad_integer`` for
  a count, year or month that is not an optional minus sign and digits fitting
  64 bits, ``bad_number`` for revenue that is not an optional minus sign,
  digits and an optional point followed by digits;
* fields are not trimmed and an empty field is NULL.

CSV files in storage are split into such lines by ``data_lines_of_files``. Where
one bad line should fail the whole read, ``read_csv_files`` uses Spark's CSV
reader with an explicit schema, one header line and FAILFAST.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One CSV field: a quoted field with doubled quotes inside, or an unquoted one.
# Possessive quantifiers keep long fields from building deep backtracking state.
FIELD_PATTERN = '"(?:[^"]++|"")*+"|[^,"]*+'
# The same holds for lines of very many fields. \A and \z leave no line end out, as ^ and $ would.
LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "text", "date", "integer" or "number"


@dataclass(frozen=True)
class Stage:
    name: str
    fields: tuple[Field, ...]

    @property
    def schema(self) -> T.StructType:
        types = {"text": T.StringType(), "date": T.DateType(), "integer": T.LongType(), "number": T.DoubleType()}
        return T.StructType([T.StructField(f.name, types[f.kind]) for f in self.fields])


CAMPAIGN_SPEND_STAGE = Stage(
    "campaign_spend",
    (
        Field("campaign", "text"),
        Field("channel", "text"),
        Field("date", "date"),
        Field("total_clicks", "integer"),
        Field("total_cost", "integer"),
        Field("ads_served", "integer"),
    ),
)

MONTHLY_REVENUE_STAGE = Stage(
    "monthly_revenue",
    (Field("year", "integer"), Field("month", "integer"), Field("revenue", "number")),
)

STAGES = {s.name: s for s in (CAMPAIGN_SPEND_STAGE, MONTHLY_REVENUE_STAGE)}

REASONS = {"date": "bad_date", "integer": "bad_integer", "number": "bad_number"}


def _field_value(raw: Column) -> Column:
    quoted = F.startswith(raw, F.lit('"'))
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(raw), F.lit(""))


def _valid(value: Column, kind: str) -> Column:
    """True when a field's text is acceptable for its kind (NULL is acceptable)."""
    if kind == "text":
        return F.lit(True)
    if kind == "date":
        ok = F.regexp_like(value, F.lit(DATE_PATTERN)) & F.try_to_date(value, "yyyy-MM-dd").isNotNull()
    elif kind == "integer":
        ok = F.regexp_like(value, F.lit(INTEGER_PATTERN)) & _fits_long(value)
    else:
        ok = F.regexp_like(value, F.lit(NUMBER_PATTERN))
    return value.isNull() | F.coalesce(ok, F.lit(False))


def _fits_long(value: Column) -> Column:
    return value.try_cast("bigint").isNotNull()


def _typed(value: Column, kind: str) -> Column:
    if kind == "text":
        return value
    if kind == "date":
        return F.try_to_date(value, "yyyy-MM-dd")
    if kind == "integer":
        return value.try_cast("bigint")
    return value.try_cast("double")


def parse_stage_lines(lines: DataFrame, stage: Stage) -> DataFrame:
    """Data lines of one stage with their typed fields and a reason (NULL when valid).

    Headers and empty lines are dropped here: they are never loaded and never bad.
    """
    return parse_lines(
        lines.where((F.col("stage") == F.lit(stage.name)) & (F.col("line_no") != 1) & (F.col("line") != F.lit(""))), stage
    )


def parse_lines(data: DataFrame, stage: Stage) -> DataFrame:
    """Typed fields and reason of data lines (stage, file_name, line_no, line), headers and empty lines left out."""
    # Prefixing a comma makes every field follow exactly one comma, so the
    # extraction never has to match an empty string.
    raw = F.regexp_extract_all(
        F.concat(F.lit(","), F.col("line")), F.lit(f",({FIELD_PATTERN})"), F.lit(1)
    )
    split = F.when(F.regexp_like(F.col("line"), F.lit(LINE_PATTERN)), F.transform(raw, _field_value))
    # Exploding a one-element array evaluates the split once per line; a later
    # filter on the reason cannot be pushed beneath the generator, so the
    # regular expressions are never re-evaluated inside it.
    fields = data.select("stage", "file_name", "line_no", "line", F.explode(F.array(split)).alias("_f"))
    n = len(stage.fields)
    complete = F.col("_f").isNotNull() & (F.size("_f") == F.lit(n))
    values = {f.name: F.col("_f")[i] for i, f in enumerate(stage.fields)}
    reason = F.when(~complete, F.lit("field_count"))
    for f in stage.fields:
        if f.kind != "text":
            reason = reason.when(~_valid(values[f.name], f.kind), F.lit(REASONS[f.kind]))
    return fields.select(
        "stage", "file_name", "line_no", "line",
        *[F.when(complete, _typed(values[f.name], f.kind)).alias(f.name) for f in stage.fields],
        reason.alias("reason"),
    )


def valid_rows(lines: DataFrame, stage: Stage) -> DataFrame:
    """Typed rows of the valid data lines of one stage, with file and line number."""
    parsed = parse_stage_lines(lines, stage)
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[f.name for f in stage.fields]
    )


def bad_lines(lines: DataFrame, stages: tuple[Stage, ...] = tuple(STAGES.values())) -> DataFrame:
    """Every data line that fails its stage's rules, with the reason."""
    out = None
    for stage in stages:
        part = parse_stage_lines(lines, stage).where(F.col("reason").isNotNull()).select(
            "stage", "file_name", "line_no", "line", "reason"
        )
        out = part if out is None else out.unionByName(part)
    return out


def stage_status(lines: DataFrame, stages: tuple[Stage, ...] = tuple(STAGES.values())) -> DataFrame:
    """Per stage present: data lines, bad lines, whether it loads, and rows loaded."""
    return status_of(lines, [parse_stage_lines(lines, stage) for stage in stages])


def status_of(lines: DataFrame, parsed: list[DataFrame]) -> DataFrame:
    """``stage_status`` from already parsed stages (see ``parse_stage_lines``)."""
    out = None
    for frame in parsed:
        part = frame.groupBy("stage").agg(
            F.count(F.lit(1)).alias("data_lines"),
            F.count("reason").alias("bad_lines"),
        )
        out = part if out is None else out.unionByName(part)
    present = lines.select("stage").distinct()
    counted = present.join(out, "stage", "left").select(
        "stage",
        F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce(F.col("bad_lines"), F.lit(0)).cast("bigint").alias("bad_lines"),
    )
    return counted.select(
        "stage", "data_lines", "bad_lines",
        (F.col("bad_lines") == 0).alias("loaded"),
        F.when(F.col("bad_lines") == 0, F.col("data_lines")).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, file_name) of every file below a folder that has at least one byte. Contents are not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return found.select("path", F.col("_metadata.file_path").alias("file_name"))


def data_lines_of_files(spark: SparkSession, paths: list[str], stage: Stage) -> DataFrame:
    """Data lines (stage, file_name, line_no, line) of CSV files: every line that is not empty but each file's first.

    Large files are split over tasks, so lines have no number; ``line_no`` is NULL.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
        F.monotonically_increasing_id().alias("place"),
    )
    # A task reads a split from front to back, so the first line has the least place of the split at byte 0.
    headers = lines.where("start = 0").groupBy("file_name").agg(F.min("place").alias("place"))
    return lines.join(headers, ["file_name", "place"], "left_anti").where(F.col("line") != "").select(
        F.lit(stage.name).alias("stage"), "file_name", F.lit(None).cast("bigint").alias("line_no"), "line"
    )


def read_csv_files(
    spark: SparkSession, path: str, stage: Stage, sep: str = ",", header: bool = True
) -> DataFrame:
    """Read landed CSV files with the stage's explicit schema; any malformed line fails the read."""
    return (
        spark.read.schema(stage.schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )


#: Quotes are doubled and blanks kept; NULL is an empty field, and empty text a quoted one.
EXCHANGE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


#: A record may span lines, so one task reads a whole file; files of so many records keep its share small.
RECORDS_PER_FILE = 500_000


def write_exchange_files(df: DataFrame, path: str) -> None:
    """Write a table as CSV files that ``read_exchange_files`` reads back exactly."""
    df.write.options(**EXCHANGE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(path)


def read_exchange_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a given schema; a field or record that does not fit fails the read.

    The reader turns an empty field into the null marker and the marker into
    NULL. A marker made up for this read is equal to no text.
    The condition is always true. It uses every column, so that a bad field
    fails a query that selects only others, too.
    """
    options = {**EXCHANGE_OPTIONS, "multiLine": True, "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    rows = spark.read.schema(schema).options(**options).csv(path)
    return rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(1)) == 0)

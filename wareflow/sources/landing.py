"""The landing zone: batches written as CSV files, read back by column position.

Landing dialect (one rule set for every table):

* UTF-8, a header of the quoted column names, then one line per row;
* every field wrapped in double quotes, an inner double quote doubled;
* null and empty text both land as ``""`` and both read back as null;
* each CR and each LF inside text becomes one space (CRLF gives two), so a record
  is always exactly one line; padding and every other character are kept;
* dates as ``YYYY-MM-DD``, integers as plain digits, decimals in plain notation
  with their scale, binary as lowercase hex.

Each landing goes to its own run folder, so a later extract never overwrites a batch
that has not been loaded yet.  Spark writes one part file per task, so landing is as
parallel as the extract that feeds it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareflow.functions.scalars import landing_text
from wareflow.sources import fs

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


@dataclass
class LandedBatch:
    """Where a batch landed, how many rows it held and the greatest cursor value among
    them (taken from the typed rows as they were written, before any text rendering)."""

    path: str
    rows: int
    max_cursor: object = None


def landing_frame(df: DataFrame) -> DataFrame:
    """``df`` with every column rendered as its landing text."""
    return df.select(*[landing_text(f) for f in df.schema.fields])


# Compressed files cannot be split, so they hold at most this many records.
COMPRESSED_RECORDS = 1_000_000


def write_landing(df: DataFrame, path: str, cursor: str | None = None, compressed: bool = False) -> LandedBatch:
    """Land ``df`` as CSV under the new folder ``path`` (which must not exist), with
    ``compressed`` as gzip files, which all readers here take as they are.

    The row count and the greatest ``cursor`` value are observed during the write
    itself, so the batch is scanned once.  An empty batch still leaves a folder."""
    obs = Observation("landing")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if cursor is not None:
        metrics.append(F.max(F.col(cursor)).alias("max_cursor"))
    observed = df.observe(obs, *metrics)
    files = {"compression": "gzip", "maxRecordsPerFile": COMPRESSED_RECORDS} if compressed else {}
    (landing_frame(observed).write.mode("errorifexists")
     .options(quoteAll="true", **CSV_OPTIONS, **files).csv(path))
    fs.mkdirs(df.sparkSession, path)
    got = obs.get
    return LandedBatch(path=path, rows=int(got.get("rows", 0) or 0), max_cursor=got.get("max_cursor"))


def write_exact(df: DataFrame, path: str, cursor: str | None = None) -> LandedBatch:
    """Land ``df`` losslessly as typed Parquet under the new folder ``path``, binary as
    lowercase hex text; :func:`read_exact` restores it.

    Used for batches that are already typed (staging tables, backfill runs) where
    the CSV dialect's text rules would change values.  Count and greatest cursor
    value are observed during the write."""
    obs = Observation("landing_exact")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if cursor is not None:
        metrics.append(F.max(F.col(cursor)).alias("max_cursor"))
    hexed = {f.name: F.lower(F.hex(f.name)) for f in binary_fields(df.schema)}
    df.observe(obs, *metrics).withColumns(hexed).write.mode("errorifexists").parquet(path)
    got = obs.get
    return LandedBatch(path=path, rows=int(got.get("rows", 0) or 0), max_cursor=got.get("max_cursor"))


def binary_fields(schema: T.StructType) -> list[T.StructField]:
    return [f for f in schema.fields if isinstance(f.dataType, T.BinaryType)]


def read_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows that :func:`write_exact` landed under ``path``."""
    binary = binary_fields(schema)
    landed = T.StructType([T.StructField(f.name, T.StringType()) if f in binary else f for f in schema.fields])
    return spark.read.schema(landed).parquet(path).withColumns({f.name: F.unhex(f.name) for f in binary})


# A null marker that landing text never holds, used when empty text must stay empty.
NEVER_NULL = "\u0000"


def read_landing(spark: SparkSession, path: str | list[str], schema: T.StructType, empty_text_as_null: bool = True) -> DataFrame:
    """Typed rows of the landing files under ``path``, matched to ``schema`` by column
    position (the header is skipped, never used to infer anything).  A record that
    does not fit the schema fails the read.

    Null and empty text land alike; by default both read back as null.  With
    ``empty_text_as_null=False`` text columns keep ``""`` and other columns read an
    empty field as null."""
    text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    options = {**CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": "true"}
    if not empty_text_as_null:
        options["nullValue"] = NEVER_NULL
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if not empty_text_as_null and not isinstance(f.dataType, T.StringType):
            c = F.when(c != "", c)
        fits, value, problem = typed_field(c, f)
        message = F.concat(F.lit(f"malformed landing record: {problem}: "), F.col(f.name))
        out.append(F.when(c.isNull() | fits, value).otherwise(F.raise_error(message)).cast(f.dataType).alias(f.name))
    return spark.read.schema(text).options(**options).csv(path).select(*out)


def typed_field(text: Column, field: T.StructField) -> tuple[Column, Column, str]:
    """Whether a field's text is written as its type lands, its value, and what to say
    if it is not.  Nothing is rounded, cut or completed."""
    kind = field.dataType
    value = text.try_cast(kind)
    if isinstance(kind, T.StringType):
        return F.lit(True), text, ""
    if isinstance(kind, T.BinaryType):
        return text.rlike(r"^([0-9a-fA-F]{2})*$"), F.unhex(text), f"{field.name} is not hexadecimal"
    if isinstance(kind, T.IntegralType):
        return text.rlike(INTEGER_TEXT) & value.isNotNull(), value, f"{field.name} is not an integer"
    if isinstance(kind, T.DateType):
        value = F.try_to_date(text, "yyyy-MM-dd")
        return text.rlike(DATE_TEXT) & value.isNotNull(), value, f"{field.name} is not a YYYY-MM-DD date"
    if isinstance(kind, T.DecimalType):
        plain = rf"^-?[0-9]+(\.[0-9]{{1,{kind.scale}}})?$" if kind.scale else INTEGER_TEXT
        return text.rlike(plain) & value.isNotNull(), value, f"{field.name} is not a {kind.simpleString()}"
    return value.isNotNull(), value, f"{field.name} is not a {kind.simpleString()}"


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path`` with ``file`` and its 1-based ``line_no``.

    Line numbers are computed without moving the lines: each file split counts its
    own lines, a small per-split table turns counts into offsets, and each line adds
    its position inside the split."""
    lines = (spark.read.text(path)
             .select(F.col("value").alias("line"),
                     F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("pos")))
    chunks = (lines.groupBy("file", "block")
              .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("file").orderBy("block")
    offsets = chunks.select("file", "block", "first_pos",
                            (F.sum("n").over(w) - F.col("n")).alias("offset"))
    return (lines.join(offsets, ["file", "block"])
            .select("file", (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).alias("line_no"), "line"))


def preview(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of the first landing file under ``path`` (header
    included) as ``line_no, line``.  A file that cannot be read gives no rows and a
    logged warning, never a failure."""
    schema = "line_no int, line string"
    try:
        target = path
        names = [x for x in fs.list_names(spark, path) if not x.startswith((".", "_"))]
        if names:
            target = f"{path.rstrip('/')}/{names[0]}"
        lines = (spark.read.text(target)
                 .select(F.col("value").alias("line"),
                         F.col("_metadata.file_block_start").alias("block"),
                         F.monotonically_increasing_id().alias("pos")))
        first = lines.orderBy("block", "pos").limit(n)
        out = first.select(F.row_number().over(Window.orderBy("block", "pos")).cast("int").alias("line_no"),
                           "line")
        for row in out.collect():
            log.info("landing preview %s: %s", row["line_no"], row["line"])
        return out
    except Exception as exc:
        log.warning("cannot preview %s: %s", path, exc)
        return spark.createDataFrame([], schema)


INTEGER_TEXT = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def read_landing_quarantine(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: tuple[str, ...],
    quarantine_path: str,
) -> tuple[DataFrame, DataFrame]:
    """Read landing files, accepting records that fit ``schema`` and setting the rest
    aside with a reason.

    A record is rejected when it does not hold exactly one field per column, when an
    integer, date or decimal field is not written as it lands, or when a
    ``required`` field is empty.  Rejected records (line text, file, line number,
    reason) are written under ``quarantine_path``.  Returns ``(accepted, rejected)``,
    the accepted rows typed by ``schema``; the rejected set is read back from the
    quarantine folder.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields]
                               + [T.StructField("_corrupt_record", T.StringType(), True)])
    opts = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE",
            "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}
    lines = numbered_lines(spark, path).where(F.col("line_no") > 1)
    parsed = lines.withColumn("rec", F.from_csv(F.col("line"), text_schema.simpleString(), opts))
    problems = [F.when(F.col("rec._corrupt_record").isNotNull(),
                       F.lit(f"expected {len(schema.fields)} fields"))]
    typed = []
    for f in schema.fields:
        c = F.col(f"rec.{f.name}")
        fits, value, problem = typed_field(c, f)
        problems.append(F.when(c.isNotNull() & ~fits, F.lit(problem)))
        typed.append(value.alias(f.name))
        if f.name in required:
            problems.append(F.when(c.isNull(), F.lit(f"{f.name} is empty")))
    checked = parsed.withColumn("reason", F.concat_ws("; ", *problems))
    # Both counts are observed while the rejected records are written: one pass.
    counts = Observation("quarantine")
    observed = checked.observe(counts, F.count_if(F.col("reason") == "").alias("accepted"),
                               F.count_if(F.col("reason") != "").alias("rejected"))
    rejected = (observed.where(F.col("reason") != "")
                .select("line", "file", F.col("line_no").cast("bigint").alias("line_no"), "reason"))
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    got = counts.get
    log.info("landing %s: %s record(s) accepted, %s rejected to %s", path, got.get("accepted"),
             got.get("rejected"), quarantine_path)
    accepted = checked.where(F.col("reason") == "").select(*typed)
    return accepted, spark.read.parquet(quarantine_path)

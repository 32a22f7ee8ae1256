"""File formats: JSON Lines, header CSV, staged Parquet tables.

Readers take declared schemas (no inference) so types are stable and a bad record is
visible; writers keep text exactly (quotes, commas, newlines, edge spaces, Unicode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlens.operators.broadcast import broadcast_if_small
from dinerlens.sources import storage

# Declared schemas of the raw exports.
REVIEW_SCHEMA = (
    "review_id STRING, user_id STRING, business_id STRING, stars DOUBLE, useful BIGINT, funny BIGINT, "
    "cool BIGINT, text STRING, date TIMESTAMP_NTZ"
)
REVIEWER_SCHEMA = (
    "user_id STRING, name STRING, review_count BIGINT, member_since TIMESTAMP_NTZ, useful BIGINT, funny BIGINT, "
    "cool BIGINT, fans BIGINT, average_stars DOUBLE, compliment_hot BIGINT, compliment_more BIGINT, "
    "compliment_profile BIGINT, compliment_cute BIGINT, compliment_list BIGINT, compliment_note BIGINT, "
    "compliment_plain BIGINT, compliment_cool BIGINT, compliment_funny BIGINT, compliment_writer BIGINT, "
    "compliment_photos BIGINT"
)
BUSINESS_SCHEMA = (
    "business_id STRING, name STRING, address STRING, city STRING, state STRING, postal_code STRING, "
    "latitude DOUBLE, longitude DOUBLE, stars DOUBLE, review_count BIGINT, is_open BIGINT, categories STRING, "
    "attributes MAP<STRING,STRING>"
)
# Keys kept when reading business records from JSON Lines.
BUSINESS_JSON_SCHEMA = (
    "business_id STRING, name STRING, address STRING, city STRING, state STRING, postal_code STRING, "
    "latitude DOUBLE, longitude DOUBLE, stars DOUBLE, review_count BIGINT, categories STRING, "
    "attributes MAP<STRING,STRING>"
)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    "nullValue": "",
}


def read_jsonl(spark: SparkSession, path: str, schema: str, fail_on_malformed: bool = True) -> DataFrame:
    """JSON Lines with declared keys; absent keys read NULL, other keys are ignored.

    With ``fail_on_malformed`` a malformed line fails the whole read.
    """
    mode = "FAILFAST" if fail_on_malformed else "PERMISSIVE"
    return spark.read.schema(schema).option("mode", mode).json(path)


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files at ``path`` (line_no from 1, line), files in the order of their paths.

    Lines are numbered inside their piece of a file and shifted by the lines of all pieces
    before it, so only one row per piece is ordered as a whole.
    """
    piece = ["_file", "_start"]
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"),
    )
    pieces = lines.groupBy(*piece).agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy(*piece).rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return lines.join(shifts, piece).select((F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line")


def read_jsonl_tolerant(
    spark: SparkSession, path: str, schema: str, required: list[str]
) -> DataFrame:
    """Every line with its 1-based number, parsed fields and a status.

    status is 'ok' for a JSON object whose ``required`` keys are non-NULL and
    non-empty, 'malformed' when the line does not parse as an object, and
    'missing_id' otherwise.
    """
    df = numbered_lines(spark, path)
    obj = F.from_json(F.col("line"), "map<string,string>", {"mode": "PERMISSIVE"})
    parsed = F.from_json(F.col("line"), schema, {"mode": "PERMISSIVE"})
    is_object = F.trim(F.col("line")).startswith("{") & obj.isNotNull()
    ok = F.lit(True)
    for k in required:
        ok = ok & F.col(f"_p.{k}").isNotNull() & (F.col(f"_p.{k}") != "")
    out = df.withColumn("_p", parsed).withColumn(
        "status", F.when(~is_object, "malformed").when(ok, "ok").otherwise("missing_id")
    )
    fields = [f.split()[0] for f in schema.split(",")]
    return out.select(
        "line_no",
        *[F.when(is_object, F.col(f"_p.{f.strip()}")).alias(f.strip()) for f in fields],
        "status",
        "line",
    )


def store_checked_lines(checked: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the result of ``read_jsonl_tolerant`` below ``folder``, parsing every line once.

    Returns the stored tables ``(accepted, rejected)``: the parsed records with their line
    numbers, and the rejected lines as they stood (line_no, parsed fields, status, line).
    """
    kept = checked.withColumn("line", F.when(F.col("status") != "ok", F.col("line")))
    path = storage.write_snapshot(kept, folder)
    stored = checked.sparkSession.read.parquet(path)
    return stored.filter(F.col("status") == "ok").drop("status", "line"), stored.filter(F.col("status") != "ok")


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Header CSV folder, no index column; ``mode`` is 'overwrite' or 'append'."""
    writer = df.write.mode(mode)
    for k, v in CSV_OPTIONS.items():
        if k != "multiLine":
            writer = writer.option(k, v)
    writer.csv(path)


# Spark's CSV reader turns both an unquoted empty field and a quoted "" into NULL
# unless empty strings are read as a marker; NUL never occurs in the site's text.
_EMPTY_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Header CSV whose text fields may hold quotes, commas and newlines.

    An unquoted empty field reads NULL and a quoted ``""`` reads as the empty
    string, so NULL and empty text stay distinct through a write and read.
    """
    from pyspark.sql import types as T

    reader = spark.read.schema(schema).option("emptyValue", _EMPTY_MARKER)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            df = df.withColumn(f.name, F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)))
    return df


def exact_distinct(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows, also for tables with map columns (compared as
    their sorted entries, since Spark cannot group by a map)."""
    from pyspark.sql import types as T

    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    if not maps:
        return df.dropDuplicates()
    keyed = df
    for m in maps:
        keyed = keyed.withColumn(f"_entries_{m}", F.array_sort(F.map_entries(F.col(m))))
    subset = [c for c in keyed.columns if c not in maps]
    return keyed.dropDuplicates(subset).drop(*[f"_entries_{m}" for m in maps])


class DuplicateKeyError(ValueError):
    """A key repeats with different values in a table that must be keyed."""


def stage_tables(
    spark: SparkSession, sources: dict[str, tuple[DataFrame, str, bool]], folder: str
) -> DataFrame:
    """Persist typed tables and report rows and distinct keys per table.

    ``sources`` maps a table name to (frame, key, key_must_be_unique). Exact
    repeated rows are written once. When a unique key repeats with different values
    the job fails before anything is written. Every run writes new snapshots, so a
    rerun replaces the tables instead of appending.
    """
    deduped = {}
    for name, (df, key, unique) in sources.items():
        rows = exact_distinct(df)
        if unique:
            clash = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).limit(1).count()
            if clash:
                raise DuplicateKeyError(f"{name}: key {key} repeats with different values")
        deduped[name] = (rows, key)
    stats = None
    for name, (rows, key) in deduped.items():
        path = storage.write_snapshot(rows, f"{folder}/{name}")
        written = spark.read.parquet(path)
        s = written.agg(
            F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct(key).cast("long").alias("distinct_keys")
        ).select(F.lit(name).alias("table"), "rows", "distinct_keys")
        stats = s if stats is None else stats.unionByName(s)
    return stats


def read_staged(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The latest staged snapshot of a table."""
    path = storage.latest_snapshot(spark, f"{folder}/{name}")
    if path is None:
        raise FileNotFoundError(f"no staged table {name} in {folder}")
    return spark.read.parquet(path)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` (recursively) as (path, relative, length).

    Listed through Hadoop's file system API, which keeps names starting with '_' or
    '-' that Spark's file sources would skip.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(base).toString().rstrip("/") + "/"
    it = fs.listFiles(base, True)
    rows = []
    while it.hasNext():
        st = it.next()
        full = st.getPath().toString()
        rows.append((full, full[len(prefix):] if full.startswith(prefix) else full, int(st.getLen())))
    return spark.createDataFrame(rows, "path string, relative string, length bigint")


def labeled_images(files: DataFrame, classes: DataFrame, split: str) -> DataFrame:
    """Images laid out as <split>/<class name>/<id>.<ext>: path, class_id, split.

    ``classes`` has class_id and class_name; files of unknown classes give no row.
    """
    parts = files.select(
        "path",
        F.regexp_extract("relative", r"^([^/]+)/([^/]+)/[^/]+$", 1).alias("split"),
        F.regexp_extract("relative", r"^([^/]+)/([^/]+)/[^/]+$", 2).alias("class_name"),
    ).filter(F.col("split") == split)
    return parts.join(broadcast_if_small(classes), "class_name", "inner").select("path", "class_id", "split")

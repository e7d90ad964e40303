"""Versioned list snapshots, upload documents and report CSV export.

A snapshot is a folder ``<root>/v=<version>/`` holding the lists, the run
metrics and the consumed report messages, written into a fresh attempt
folder.  A small ``_complete`` marker, written last, names the attempt; a
reader takes the newest version that has a marker.  Nothing is overwritten
or deleted: a replay of a version that is already complete is a no-op, and
an interrupted attempt simply never gets a marker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTS = T.StructType([
    T.StructField("tier", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("email", T.StringType()),
])

MARKER = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("attempt", T.StringType()),
])


def version_name(n: int) -> str:
    """Zero-padded so that name order equals numeric order."""
    return f"{n:020d}"


def _markers(spark: SparkSession, root: str, after: str) -> DataFrame:
    """Markers of versions above ``after``; by the folder's name ``v``, so older ones are not opened."""
    root = root.rstrip("/")
    schema = T.StructType([*MARKER.fields, T.StructField("v", T.StringType())])
    return spark.read.schema(schema).option("basePath", root).json(f"{root}/v=*/_complete").where(F.col("v") > after)


def complete_versions(spark: SparkSession, root: str, after: str = "") -> list:
    """(version, attempt) of every complete snapshot above version ``after``, oldest first.

    There is one marker row per complete version, so this is bounded by the
    number of published runs.
    """
    try:
        rows = _markers(spark, root, after).orderBy("version").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return []
        raise
    return [(r["version"], r["attempt"]) for r in rows]


def publish_snapshot(spark: SparkSession, root: str, version: str, parts: dict[str, DataFrame],
                     done: dict[str, str] | None = None, folders: dict[str, str] | None = None) -> str:
    """Write every DataFrame in ``parts`` into a new attempt of ``version``.

    Returns the attempt folder.  Skips the write when the version is
    already complete, so replaying a run is harmless.  ``done`` may pass
    the complete versions when the caller has just read them; it gains this one.
    ``folders`` names, for a part, the column that gives each value a folder
    of its own.
    """
    root = root.rstrip("/")
    done = dict(complete_versions(spark, root)) if done is None else done
    if version in done:
        return done[version]
    attempt = f"{root}/v={version}/attempt={uuid.uuid4().hex[:12]}"
    for name, df in parts.items():
        by = [folders[name]] if folders and name in folders else []
        df.write.mode("errorifexists").partitionBy(*by).parquet(f"{attempt}/{name}")
    marker = spark.createDataFrame([(version, attempt)], MARKER)
    marker.coalesce(1).write.mode("errorifexists").json(f"{root}/v={version}/_complete")
    done[version] = attempt
    return attempt


def newest_attempt(spark: SparkSession, root: str) -> str | None:
    versions = complete_versions(spark, root)
    return versions[-1][1] if versions else None


class SnapshotLog:
    """The complete versions below ``root``, followed while they grow.

    For a stream, which needs them in every batch: a marker is opened once, by the
    first look after it was written, however many there are.  Versions must be
    published in ascending order, as batches are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._done: dict[str, str] = {}

    def done(self) -> dict[str, str]:
        """Version -> attempt folder, oldest first, with all that was published until now."""
        self._done.update(complete_versions(self.spark, self.root, next(reversed(self._done), "")))
        return self._done

    def newest(self) -> str | None:
        """The attempt folder of the newest version, None before the first."""
        return next(reversed(self.done().values()), None)


def read_part(spark: SparkSession, attempt: str | None, name: str, schema: T.StructType) -> DataFrame:
    """One part of a snapshot with its schema (an empty part reads as no rows)."""
    if attempt is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{attempt}/{name}")


def read_lists(spark: SparkSession, root: str) -> DataFrame:
    """The lists of the newest complete snapshot (no rows before the first)."""
    return read_part(spark, newest_attempt(spark, root), "lists", LISTS)


def list_payloads(lists: DataFrame, tiers: DataFrame) -> DataFrame:
    """One upload document per configured tier: ``{"entries": [...]}``.

    The document holds a whole list in one row, as the list service's
    replace-all call expects; it is an export format, and the snapshot is
    the form that scales.  Empty tiers get an empty array, never null.
    """
    grouped = lists.groupBy("tier").agg(F.array_sort(F.collect_list("email")).alias("entries"))
    out = (tiers.select("tier", "list_id", "list_name").join(grouped, "tier", "left")
           .withColumn("entries", F.coalesce(F.col("entries"), F.array().cast("array<string>"))))
    return out.select("tier", "list_id", "list_name", "entries",
                      F.to_json(F.struct(F.col("entries").alias("entries"))).alias("payload"))


def export_report_csv(extract: DataFrame, tier_names: list[str], path: str) -> None:
    """Write each tier's addresses as CSV with header ``EmailAddress``.

    One output folder per tier (``tier=<name>``), written by all tasks in
    parallel; each part file starts with the header.  Values are written
    unchanged (no trimming) and quoted only when they contain a comma, a
    double quote or a line break.  A tier without rows still gets a
    header-only file.
    """
    spark = extract.sparkSession
    options = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "quoteAll": False, "escape": '"'}
    (extract.select(F.col("email").alias("EmailAddress"), "tier")
     .write.mode("errorifexists").options(**options).partitionBy("tier").csv(path))
    written = spark.read.schema("EmailAddress string, tier string").csv(path)
    present = {r["tier"] for r in written.select("tier").distinct().collect()}  # from the folders' names
    for tier in tier_names:
        if tier not in present:
            (spark.createDataFrame([], "EmailAddress string").coalesce(1)
             .write.mode("errorifexists").options(**options).csv(f"{path}/tier={tier}"))


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported report CSVs back: ``tier, email``, header skipped."""
    return (spark.read.schema("EmailAddress string, tier string")
            .option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path)
            .select("tier", F.col("EmailAddress").alias("email")))

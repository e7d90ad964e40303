"""Source tables with declared schemas.

Every read states its schema.  Before reading, the file's own schema (parquet
footer only, no data) is compared with the declared one, so a missing column
or a changed type fails the job at once instead of producing nulls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardtier.session import table_path

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("code_id", T.IntegerType()),
    T.StructField("status_id", T.IntegerType()),
])

REGISTRATIONS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("email", T.StringType()),
])

ACCOUNT_CODES = T.StructType([
    T.StructField("code_id", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

TIERS = T.StructType([
    T.StructField("tier", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("list_id", T.StringType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("banner_title", T.StringType()),
    T.StructField("banner_body", T.StringType()),
])

TIER_CODES = T.StructType([
    T.StructField("code_id", T.IntegerType()),
    T.StructField("tier", T.StringType()),
])

REPORT_MAIL = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

RUN_MAIL = T.StructType([REPORT_MAIL["seq"], T.StructField("run", T.IntegerType()), REPORT_MAIL["received_at"],
                         REPORT_MAIL["content"]])

MESSAGE_TYPE = T.StructType([
    T.StructField("inbound", T.BooleanType()),
    T.StructField("outbound", T.BooleanType()),
    T.StructField("internal", T.BooleanType()),
])

SENDER = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("email", T.StructType([
        T.StructField("email", T.StringType()),
        T.StructField("local_part", T.StringType()),
        T.StructField("domain", T.StringType()),
    ])),
])

MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("type", MESSAGE_TYPE),
    T.StructField("sender", SENDER),
    T.StructField("subject", T.StringType()),
    T.StructField("flagged_rules", T.ArrayType(T.StructType([T.StructField("name", T.StringType())]))),
    T.StructField("verdict", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "registrations": REGISTRATIONS,
    "account_codes": ACCOUNT_CODES,
    "tiers": TIERS,
    "tier_codes": TIER_CODES,
    "report_mail": REPORT_MAIL,
    "run_mail": RUN_MAIL,
    "messages": MESSAGES,
}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless every declared field exists with its type."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif _strip_nullability(by_name[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``base/name.parquet`` with its declared schema, after checking it."""
    schema = schema or SCHEMAS[name]
    path = table_path(base, name)
    check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


@dataclass
class Tables:
    """Lazy access to the source tables of one folder."""

    spark: SparkSession
    base: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def collect_config(df: DataFrame, order_by: str | None = None) -> list:
    """Rows of a small configuration table, read anew on each call.

    Used for the tier settings only: they become literals in column
    expressions, which keeps routing and rule tests free of joins.
    """
    return (df.orderBy(order_by) if order_by else df).collect()


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: all rows and rows whose first column is null."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        ).select(F.lit(name).alias("table_name"), "rows", "null_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""The nightly sync of many libraries in one job, each from its own mailbox.

Libraries are rows of one plan, not a loop of jobs: routing, choosing, decoding and
priority all group by library.  What can fail is kept apart, though.  A library whose
chosen report is not valid UTF-8 keeps the lists it had and consumes no mail, while all
others publish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtier.config import STAFF_DOMAIN
from cardtier.operators import publish as pub
from cardtier.operators import reports as rep
from cardtier.session import new_work_dir, work_root
from cardtier.sources import mail as mail_src


def _consumed(spark: SparkSession, done: dict[str, str]) -> DataFrame | None:
    return spark.read.parquet(*[f"{a}/consumed" for a in done.values()]) if done else None


def sync_libraries(mail: DataFrame, tiers: DataFrame, root: str, version: str, domain: str = STAFF_DOMAIN) -> str:
    """Sync every library in ``mail`` and publish the results as ``version`` under ``root``.

    ``mail`` has ``library, seq, received_at, content``; ``seq`` need only be unique
    within a library, and mail without a library is left out.  Returns the attempt
    folder, with these parts:

    - ``lists``: ``tier, priority, email`` in a folder for each library that published;
    - ``libraries``: ``library, failed`` for each library in ``mail``;
    - ``consumed``: ``library, seq, received_at`` of the mail that successful libraries used up;
    - ``in_force``: ``library, version``: whose lists count for a library after this run.
    """
    spark = mail.sparkSession
    done = dict(pub.complete_versions(spark, root))
    if version in done:
        return done[version]
    work_root(spark)
    mail = mail.where(F.col("library").isNotNull())
    heads = mail_src.envelopes(mail, _consumed(spark, done), ("library",))
    routed = (rep.route_by_subject(heads, rep.tier_settings(tiers))
              .select("library", "seq", "received_at", "tier", "priority").checkpoint(eager=True))
    chosen = routed.groupBy("library", "tier", "priority").agg(F.max("seq").alias("seq"))
    # At most one row for each library and tier, here and in what follows from it, so it can be
    # broadcast; whole messages are never shuffled.
    reports = (chosen.select("library", "seq").distinct()
               .withColumn("report", F.monotonically_increasing_id()).checkpoint(eager=True))
    chosen_mail = mail.join(F.broadcast(reports), ["library", "seq"]).select(F.col("report").alias("seq"), "content")
    decoded = new_work_dir(spark, "library-reports")  # each report is decoded once, for lists and failures
    mail_src.checked_csv_records(chosen_mail).write.parquet(decoded)
    records = spark.read.parquet(decoded).withColumnRenamed("seq", "report")

    failed = (records.where(~F.col("valid")).select("report").distinct()
              .join(reports, "report").select("library").distinct().checkpoint(eager=True))
    usable = (chosen.join(reports, ["library", "seq"]).join(F.broadcast(failed), "library", "left_anti")
              .select("report", "library", "tier", "priority"))
    lists = (rep.clean_values(records.where("valid"), domain).where("keep").select("report", "email")
             .join(F.broadcast(usable), "report")
             .groupBy("library", "email").agg(F.min(F.struct("priority", "tier")).alias("best"))
             .select("library", "best.tier", "best.priority", "email"))
    libraries = (mail.select("library").distinct().join(F.broadcast(failed.withColumn("failed", F.lit(True))), "library", "left")
                 .select("library", F.coalesce("failed", F.lit(False)).alias("failed")))
    in_force = libraries.where(~F.col("failed")).select("library", F.lit(version).alias("version"))
    if done:
        before = spark.read.parquet(f"{done[max(done)]}/in_force")
        in_force = in_force.unionByName(before.join(in_force, "library", "left_anti"))
    return pub.publish_snapshot(spark, root, version, {
        # By ranges, a small library's addresses meet in one file and a large one's are split among tasks.
        "lists": lists.repartitionByRange("library", "email"),
        "libraries": libraries,
        "consumed": (routed.select("library", "seq", "received_at").distinct()
                     .join(F.broadcast(failed), "library", "left_anti")),
        "in_force": in_force,
    }, done, {"lists": "library"})


def lists_in_force(spark: SparkSession, root: str) -> DataFrame:
    """``library, tier, priority, email``: each library's lists from its newest successful sync.

    At least one version must have been published under ``root``.
    """
    done = dict(pub.complete_versions(spark, root))
    in_force = spark.read.parquet(f"{done[max(done)]}/in_force")
    kind = in_force.schema["library"].dataType.simpleString()
    rows = spark.createDataFrame([], f"library {kind}, tier string, priority int, email string")
    for version in sorted(r["version"] for r in in_force.select("version").distinct().collect()):
        lists = spark.read.schema(rows.schema).parquet(f"{done[version]}/lists")
        owners = in_force.where(F.col("version") == version).select("library")
        rows = rows.unionByName(lists.join(owners, "library", "left_semi"))
    return rows

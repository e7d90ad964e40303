"""Plan checks: Python only where mail is decoded, pushed filters, one accounts scan."""

from __future__ import annotations

from cardtier.jobs import accounts as acc_jobs
from cardtier.jobs import triage as tri_jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_list_and_triage_plans(spark, sf0001):
    for df in (acc_jobs.build_lists_direct(spark, sf0001), tri_jobs.triage_messages(spark, sf0001),
               acc_jobs.code_profile(spark, sf0001)):
        plan = physical(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_tier_extract_scans_accounts_once_with_pushed_filters(spark, sf0001):
    plan = physical(acc_jobs.tier_extract(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "accounts.parquet" in line]
    assert len(scans) == 1
    assert "EqualTo(status_id,1)" in scans[0]
    assert "ReadSchema: struct<account_id:bigint,code_id:int,status_id:int>" in scans[0]


def test_messages_scan_reads_only_needed_fields(spark, sf0001):
    plan = physical(tri_jobs.triage_messages(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "messages.parquet" in line]
    assert scans and all("subject" not in s and "display_name" not in s for s in scans)


def test_chosen_reports_are_fetched_with_a_pushed_filter(spark, sf0001):
    from cardtier.plans import sync
    from cardtier.sources import mail

    run = sync.plan_sync(mail.read_report_mail(spark, sf0001), spark.read.parquet(f"{sf0001}/tiers.parquet"))
    plan = physical(run.lists)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "report_mail.parquet" in line]
    assert scans and all("In(seq," in s for s in scans)


def test_messages_are_shuffled_once_by_sender_and_salt(spark, sf0001):
    """Without adaptive execution, as in a stream: hot senders get their salt before the only shuffle."""
    from cardtier.operators import joins

    left = spark.range(1000).selectExpr("id", "if(id % 3 = 0, 'hot', concat('k', id)) AS sender", "repeat('x', 50) AS body")
    path = joins.new_work_dir(spark, "plan-test")
    left.write.parquet(path)
    left = spark.read.parquet(path)
    right = spark.range(1000).selectExpr("concat('k', id) AS sender", "id AS n")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
        joined = joins.salted_join(left, right, "sender", ["id"], hot_rows=100)
        plan = physical(joined)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2 and all("sender" in s and "_salt" in s for s in shuffles)  # one for each side
    assert joined.count() == 1000

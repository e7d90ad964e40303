"""Bursts of suspect mail."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from cardtier.jobs import accounts, triage
from cardtier.operators import publish as pub
from cardtier.sources.tables import MESSAGES
from cardtier.streaming import batches
from cardtier.streaming.bursts import SUSPECT, bursts, suspect_stream


def plain_bursts(rows, gap):
    """The same bursts, sender by sender and message by message."""
    own = defaultdict(list)
    for sender, tier, at, message in rows:
        own[sender].append((at, message, tier))
    found = set()
    for sender, mail in own.items():
        mail.sort()
        runs = [[mail[0]]]
        for before, row in zip(mail, mail[1:]):
            if row[0] - before[0] > gap:
                runs.append([])
            runs[-1].append(row)
        found |= {(sender, run[0][2], run[0][0], run[-1][0], len({m for _, m, _ in run})) for run in runs}
    return found


def test_bursts_equal_a_plain_search(spark):
    draw = random.Random(3)
    start = dt.datetime(1969, 12, 31, 12)  # slots before and after 1970 alike
    rows = [(f"s{draw.randrange(4)}@x.org", "full", start + dt.timedelta(minutes=30 * draw.randrange(150)), draw.randrange(60))
            for _ in range(150)]
    rows += [("edge@x.org", "full", start, 1), ("edge@x.org", "full", start + dt.timedelta(hours=1), 2),
             ("edge@x.org", "full", start + dt.timedelta(hours=2, microseconds=1), 3)]
    got = {tuple(r) for r in bursts(spark.createDataFrame(rows, SUSPECT)).collect()}
    assert got == plain_bursts(rows, dt.timedelta(hours=1))
    assert sum(r[0] == "edge@x.org" for r in got) == 2


def test_late_mail_and_restarts_correct_the_bursts(spark, sf0001, scratch):
    lists, out = f"{scratch}/lists", f"{scratch}/out"
    pub.publish_snapshot(spark, lists, pub.version_name(0), {"lists": accounts.build_lists_direct(spark, sf0001)})
    tiers = spark.read.parquet(f"{sf0001}/tiers.parquet")
    table = pq.read_table(f"{sf0001}/messages.parquet")
    half = table.num_rows // 2
    landing = Path(scratch, "in")
    landing.mkdir()
    for name, part in (("b", table.slice(half)), ("a", table.slice(0, half))):  # the older half lands last
        pq.write_table(part, landing / f"{name}.parquet")
        suspect_stream(batches.stream_table(spark, str(landing), MESSAGES), lists, tiers, out, f"{scratch}/ck")
    got = {tuple(r) for r in bursts(batches.read_all_batches(spark, out, "rows", SUSPECT), 86_400).collect()}
    suspect = triage.triage_messages(spark, sf0001).where("tier is not null and verdict = 'malicious'")
    rows = [tuple(r) for r in suspect.select(*SUSPECT.names).collect()]
    assert rows and got == plain_bursts(rows, dt.timedelta(days=1))

"""Mail triage: tier rules, banners and the two automations.

The three membership rules of the tiers collapse into one left join of the
messages to the priority-resolved lists: the tier that wins priority is
exactly the rule that fires, since a lower tier's rule requires the sender
to be in no higher list.  The join is the only shuffle of the messages and
is salted for hot senders (one sender may send a large share of all mail).
The same code runs on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtier.config import SYNC_TIME
from cardtier.functions.addresses import normalize_address, sender_address
from cardtier.functions.time import utc_date, utc_instant
from cardtier.operators.joins import HOT_KEY_ROWS, HOT_KEY_SAMPLE, hot_keys, measured, salted_join
from cardtier.operators.lists import resolve_priority
from cardtier.sources.tables import collect_config


def rule_names(tiers: DataFrame) -> list[str]:
    """The tier rules' names, highest priority first."""
    return [r["rule_name"] for r in collect_config(tiers.select("priority", "rule_name"), "priority")]


def is_inbound(type_col: Column | str = "type") -> Column:
    """``type.inbound`` with a null struct or flag counting as not inbound."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c.getField("inbound"), F.lit(False))


def flagged_names(flags: Column | str = "flagged_rules") -> Column:
    """Names of already flagged rules; a null array counts as empty.

    Field extraction over the array (``flagged_rules.name``) stays in
    generated code, unlike a lambda over the elements.
    """
    c = F.col(flags) if isinstance(flags, str) else flags
    return F.coalesce(c.getField("name"), F.array().cast("array<string>"))


def any_flagged(names: Column, wanted: list[str]) -> Column:
    """Some flagged name equals one of ``wanted`` exactly; never null."""
    if not wanted:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(names, F.array(*[F.lit(w) for w in wanted])), F.lit(False))


def prepare_messages(messages: DataFrame, fold_sender: bool = True) -> DataFrame:
    """Flatten the nested message record into the columns triage needs.

    ``sender_email`` is the From address trimmed and lower-cased, as the
    lists are; ``fold_sender=False`` keeps it exactly as written, for a
    case-sensitive match.
    """
    raw = sender_address("sender")
    return messages.select(
        "message_id", "received_at", "ingested_at",
        is_inbound("type").alias("is_inbound"),
        raw.alias("sender_raw"),
        (normalize_address(raw) if fold_sender else raw).alias("sender_email"),
        "verdict",
        flagged_names("flagged_rules").alias("incoming_rules"),
    )


def sender_hot_keys(messages: DataFrame, hot_rows: int = HOT_KEY_ROWS,
                    inbound_only: bool = True, fold_sender: bool = True) -> DataFrame:
    """Senders estimated to hold at least ``hot_rows`` rows, from a sample.

    The sample is taken before any column is derived, so only sampled rows
    are normalised; it decides how rows are spread, not which rows join.
    Rows are chosen by a hash of their content, so every evaluation agrees.
    """
    chosen = F.pmod(F.xxhash64("message_id", "ingested_at"), F.lit(10_000)) < F.lit(int(HOT_KEY_SAMPLE * 10_000))
    sampled = prepare_messages(messages.where(chosen), fold_sender)
    if inbound_only:
        sampled = sampled.where(F.col("is_inbound"))
    keys = sampled.select(F.col("sender_email").alias("_key"))
    return measured(hot_keys(keys, "_key", hot_rows, 1 / HOT_KEY_SAMPLE))


def sender_tiers(prepared: DataFrame, lists: DataFrame, hot: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Attach ``priority`` of the sender's list to inbound rows (null otherwise).

    ``lists`` must hold one row per address (``email, priority``), or one row per
    address and span of time (``in_force``, ``replaced``: null for still in force)
    of which no two overlap.  ``hot`` (from ``sender_hot_keys``) names the senders
    to salt.
    """
    keyed = prepared.withColumn("_key", F.when(F.col("is_inbound"), F.col("sender_email")))
    spans = [c for c in ("in_force", "replaced") if c in lists.columns]
    right = lists.select(F.col("email").alias("_key"), "priority", *spans)
    within = ((F.col("received_at") >= F.col("in_force"))
              & (F.col("replaced").isNull() | (F.col("received_at") < F.col("replaced")))) if spans else None
    return salted_join(keyed, right, "_key", ["message_id", "ingested_at", "sender_email"], "left",
                       hot_rows, hot, within).drop("_key", *spans)


def triage(messages: DataFrame, lists: DataFrame, tiers: DataFrame, *,
           lists_resolved: bool = False, hot_rows: int = HOT_KEY_ROWS,
           keep: list[str] | None = None, fold_sender: bool = True) -> DataFrame:
    """Label every message row: tier, banner, flags and classification.

    ``lists`` holds ``tier, priority, email``.  Priority is resolved on them
    first, so an address in several tiers gets one banner and the join never
    multiplies messages; pass ``lists_resolved=True`` only for lists that
    are disjoint by construction (published snapshots, ``build_lists``).
    Row count is preserved, repeats included.
    """
    if not lists_resolved:
        lists = resolve_priority(lists.select("priority", "email"), tiers)
    hot = sender_hot_keys(messages, hot_rows, fold_sender=fold_sender)
    return classify(sender_tiers(prepare_messages(messages, fold_sender), lists, hot, hot_rows), tiers, keep)


def classify(labelled: DataFrame, tiers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Banner, flags and classification of prepared messages that have their sender's ``priority``."""
    names = rule_names(tiers)
    settings = tiers.select("priority", "tier", "rule_name", "banner_title", "banner_body")
    joined = labelled.join(settings, "priority", "left")
    fired = F.col("tier").isNotNull()
    known = fired | any_flagged(F.col("incoming_rules"), names)
    flags = F.when(fired, F.concat(F.col("incoming_rules"), F.array(F.col("rule_name")))) \
             .otherwise(F.col("incoming_rules"))
    classification = (F.when(F.col("is_inbound") & known, F.lit("Benign"))
                      .when(F.col("is_inbound") & (F.col("verdict") == F.lit("malicious")), F.lit("Malicious")))
    out = joined.select(
        "message_id", "received_at", "is_inbound", "sender_email", "verdict", "tier",
        "rule_name", "banner_title", "banner_body", flags.alias("flagged_rules"),
        classification.alias("classification"), *(keep or []))
    return out


def triage_as_received(messages: DataFrame, periods: DataFrame, nights: DataFrame, tiers: DataFrame,
                       sync_time: tuple[int, int] = SYNC_TIME, hot_rows: int = HOT_KEY_ROWS,
                       keep: list[str] | None = None) -> DataFrame:
    """Triage each message row against the lists in force when it was received.

    ``periods`` says from which night's run until which other one an address was on
    a list; ``nights`` names for each night the run whose lists were in force after
    it.  The join is by address and time, so an address is held once for each
    unbroken stay on a list, however many nights it lasts.  ``list_night`` is the
    night of the run whose lists applied, null before the first.
    """
    hour, minute = sync_time
    lists = periods.join(tiers.select("tier", "priority"), "tier").select(
        "email", "priority", utc_instant("from_night", hour, minute).alias("in_force"),
        utc_instant("until_night", hour, minute).alias("replaced"))
    labelled = sender_tiers(prepare_messages(messages), lists, sender_hot_keys(messages, hot_rows), hot_rows)
    out = classify(labelled, tiers, ["ingested_at", *(keep or [])])
    last = nights.agg(F.max("night").alias("night"), F.max("source_night").alias("source_night")).first()
    day = utc_date("received_at")
    run = F.when(F.col("received_at") < utc_instant(day, hour, minute), F.date_sub(day, 1)).otherwise(day)
    calendar = F.broadcast(nights.select(F.col("night").alias("_run"), "source_night"))  # one row for each night
    return (out.withColumn("_run", run).join(calendar, "_run", "left")
            .withColumn("list_night", F.when(F.col("_run") > F.lit(last["night"]), F.lit(last["source_night"]))
                        .otherwise(F.col("source_night")))
            .select("message_id", "received_at", "list_night", "sender_email", "tier", "classification",
                    "ingested_at", *(keep or [])))


def quarantine_release(as_received: DataFrame, lists: DataFrame) -> DataFrame:
    """Messages quarantined under the lists of their time whose sender is on today's ``lists``.

    One row per message id, its first landing, with the tier that the sender has now.
    """
    held = as_received.where(F.col("classification") == "Malicious").drop("tier", "classification")
    now = lists.select(F.col("email").alias("sender_email"), "tier")
    found = salted_join(held, now, "sender_email", ["message_id", "ingested_at"], "inner")
    return first_landing(found).select("message_id", "received_at", "sender_email", "list_night", "tier")


def rule_fired(triaged: DataFrame, tier: str) -> DataFrame:
    """``message_id, fired`` for one tier's detection rule."""
    return triaged.select("message_id", F.coalesce(F.col("tier") == F.lit(tier), F.lit(False)).alias("fired"))


def attach_banner(triaged: DataFrame) -> DataFrame:
    """Banner columns of the firing tier rule; no tier, no banner."""
    return triaged.select(
        "message_id", "tier", "rule_name", "banner_title", "banner_body",
        F.when(F.col("tier").isNotNull(), F.lit("informational")).alias("severity"))


def auto_benign(triaged: DataFrame) -> DataFrame:
    """``message_id, benign``: inbound and a tier rule fired or was flagged on arrival."""
    return triaged.select("message_id", F.coalesce(F.col("classification") == "Benign",
                                                   F.lit(False)).alias("benign"))


def auto_malicious(triaged: DataFrame) -> DataFrame:
    """``message_id, malicious``: inbound, not benign, verdict exactly 'malicious'."""
    return triaged.select("message_id", F.coalesce(F.col("classification") == "Malicious",
                                                   F.lit(False)).alias("malicious"))


def flagged_on_arrival(messages: DataFrame, tiers: DataFrame) -> DataFrame:
    """``message_id, flagged``: an incoming flag already names a tier rule."""
    return messages.select("message_id", any_flagged(flagged_names("flagged_rules"), rule_names(tiers)).alias("flagged"))


def inbound_only(messages: DataFrame) -> DataFrame:
    """Rows whose ``type.inbound`` is true, with the raw sender address."""
    return messages.where(F.col("type").getField("inbound") == F.lit(True)).select(
        "message_id", "received_at", sender_address("sender").alias("sender_email_raw"))


def sender_in_list(messages: DataFrame, distinct_sets: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per (message row, tier set holding its sender), any direction."""
    prepared = prepare_messages(messages).select("message_id", "ingested_at", F.col("sender_email").alias("_key"))
    right = distinct_sets.select(F.col("email").alias("_key"), "tier")
    hot = sender_hot_keys(messages, hot_rows, inbound_only=False)
    return salted_join(prepared, right, "_key", ["message_id", "ingested_at"], "inner", hot_rows, hot) \
        .select("message_id", "tier")


def sender_not_in_list(messages: DataFrame, lists: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Inbound rows whose sender is null or in no list."""
    prepared = (prepare_messages(messages).where(F.col("is_inbound"))
                .withColumn("_key", F.col("sender_email")))
    right = lists.select(F.col("email").alias("_key"))
    hot = sender_hot_keys(messages, hot_rows)
    return salted_join(prepared, right, "_key", ["message_id", "ingested_at"], "left_anti", hot_rows, hot) \
        .select("message_id", "sender_email", "verdict")


def first_landing(df: DataFrame) -> DataFrame:
    """One row per ``message_id``: the earliest ``ingested_at``.

    Ties go to the earliest ``received_at``, then the smallest sender (null
    first), so repeats that disagree still give a reproducible row.  It is a
    ``min`` over a struct led by those keys, which combines map-side, so even
    a message delivered a huge number of times reduces to one row per task
    before the shuffle.
    """
    keys = [c for c in ("ingested_at", "received_at", "sender_email") if c in df.columns]
    rest = [c for c in df.columns if c not in keys and c != "message_id"]
    best = df.groupBy("message_id").agg(F.min(F.struct(*keys, *rest)).alias("_first"))
    return best.select(*["message_id" if c == "message_id" else F.col("_first")[c].alias(c) for c in df.columns])

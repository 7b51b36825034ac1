"""Follow requests, queue items and reviews through the logs that the write operations leave.

Log messages name the records they are about by id ("RequestID=12").  Each job
filters a log to the messages it needs during the scan, extracts the ids, and
joins on them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.operators.changes import wall_clock
from certloom.operators.ordered import spread
from certloom.plans.reports import EXTRACT_DATE, _d
from certloom.sources import views
from certloom.sources.tables import Tables

# The notification and error logs hold nothing older.
LOGS_START = dt.datetime(2024, 7, 1)
STATUS_CHANGE = r"(?s)^TrainingRequestID=([0-9]{1,18}) status changed from \[([^\]]*)\] to \[([^\]]*)\] by (.*)$"
WARNING_START = "Certification for "
REVIEW_START = "Review completed for "


def _named_ids(text: str, marker: str) -> Column:
    """Every id that ``text`` names as ``marker`` followed by the number."""
    return F.regexp_extract_all(text, F.lit(rf"{marker}=(0|[1-9][0-9]{{0,17}})(?![0-9])"), F.lit(1)).cast("array<bigint>")


def _is_audit() -> Column:
    return F.lower(F.trim("log_category")) == "audit"


def request_status_timeline(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every logged status change of a request, in order, with unlogged changes and today's status marked."""
    log = t["error_log"].filter(_is_audit() & F.col("error_message").rlike(STATUS_CHANGE))

    def part(i: int) -> Column:
        return F.regexp_extract("error_message", STATUS_CHANGE, i)

    entries = log.select("error_log_id", "error_message", "logged_date").distinct().select(
        "error_log_id", part(1).cast("bigint").alias("training_request_id"),
        c.request_status(part(2)).alias("old_status"), c.request_status(part(3)).alias("new_status"),
        part(4).alias("actor"), F.col("logged_date").alias("changed_at"),
    )
    # A request changes its status a few times in its life, so its entries fit in one task.
    in_order = Window.partitionBy("training_request_id").orderBy("error_log_id")
    entries = entries.select(
        "*", F.row_number().over(in_order).alias("change_number"), F.lead("changed_at").over(in_order).alias("next_change_at"),
        F.lead("error_log_id").over(in_order).isNull().alias("is_last"),
        F.coalesce(F.col("old_status") != F.lag("new_status").over(in_order), F.lit(False)).alias("gap_before"),
    )
    today = views.requests(t, "training_request_id").select("training_request_id", "status")
    return entries.join(today, "training_request_id", "left").select(
        "error_log_id", "training_request_id", "change_number", "old_status", "new_status", "actor", "changed_at",
        "next_change_at", "gap_before", F.when(F.col("is_last"), F.col("new_status") == F.col("status")).alias("matches_today"),
    )


def lapse_follow_up(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per queue item: when the employee was warned, reviewed and certified again, and the days between."""
    items = t["expired_certification_queue"].select(
        "queue_id", "training_request_id", "business_employee_id", c.code_key("course_code").alias("course_code"), "expiry_date"
    )
    warned = (
        t["notification_log"].filter(F.col("message_text").startswith(WARNING_START))
        .select("sent_date", F.explode(_named_ids("message_text", "QueueID")).alias("queue_id"))
        .groupBy("queue_id").agg(F.min("sent_date").alias("warned_at"))
    )
    decision = c.canonical("review_decision", c.REVIEW_DECISIONS)
    reviewed = t["certification_release_review"].groupBy("training_request_id").agg(
        F.max(F.struct("review_id", decision.alias("review_decision"), "review_date")).alias("review")
    )
    exam, expiry = F.col("exam_date"), F.col("certification_expiry_date")
    passed = t["training_requests"].filter(
        c.request_status().isin(c.COMPLETED, c.EXPIRED) & (exam <= _d(as_of)) & (expiry >= exam)
    ).select(
        "business_employee_id", c.code_key("course_code").alias("course_code"), F.col("training_request_id").alias("renewal_id"),
        "exam_date", "certification_expiry_date",
    )
    renewed = (
        items.join(passed, ["business_employee_id", "course_code"])
        .filter((F.col("renewal_id") != F.col("training_request_id")) & (expiry > F.col("expiry_date")))
        .groupBy("queue_id").agg(F.min("exam_date").alias("renewed_on"))
    )
    until = F.coalesce("renewed_on", _d(as_of))
    return (
        items.join(warned, "queue_id", "left").join(renewed, "queue_id", "left").join(reviewed, "training_request_id", "left")
        .select(
            "queue_id", "training_request_id", "business_employee_id", "course_code", "expiry_date", "warned_at",
            "review.review_decision", F.col("review.review_date").alias("reviewed_at"), "renewed_on",
            F.greatest(F.date_diff(until, "expiry_date") - 1, F.lit(0)).alias("days_uncovered"),
        )
    )


def workflow_trail_gaps(t: Mapping[str, DataFrame], start: dt.datetime = LOGS_START) -> DataFrame:
    """State changes without the log entries written with them, and log entries without their change.

    Changes before ``start`` need no entry.
    """
    requests = spread(t["training_requests"].select("training_request_id", "created_date"), "training_request_id").distinct()
    notes = views.notifications({"notification_log": spread(t["notification_log"], "notification_id")}, "message_text")
    confirmations = notes.filter(F.col("type") == c.ENROLLMENT_CONFIRMATION).select(
        "notification_id", F.explode_outer(_named_ids("message_text", "RequestID")).alias("training_request_id")
    )
    warned = notes.filter(F.col("type") == c.EXPIRY_WARNING).select(
        F.explode(_named_ids("message_text", "QueueID")).alias("queue_id")
    )
    items = views.queue(t).select("queue_id", "training_request_id", "status", "queued_date")
    resolved = items.filter(F.col("status") == c.RESOLVED)
    reviews = t["certification_release_review"].select("review_id", "training_request_id", "review_date")
    audited = t["error_log"].filter(_is_audit() & F.col("error_message").startswith(REVIEW_START)).select(
        F.explode(_named_ids("error_message", "QueueID")).alias("queue_id")
    )
    audited_requests = items.join(audited, "queue_id", "left_semi")
    matched = confirmations.join(requests, "training_request_id", "left_semi")
    since = wall_clock(start)

    def gap(name: str, rows: DataFrame, key: str) -> DataFrame:
        return rows.select(F.lit(name).alias("gap"), F.col(key).alias("record_id"))

    def without(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
        return rows.join(others, key, "left_anti")

    new_requests = requests.filter(F.col("created_date") >= since)
    notified = items.filter((F.col("status") == c.NOTIFIED) & (F.col("queued_date") >= since))
    new_reviews = reviews.filter(F.col("review_date") >= since)
    return (
        gap("enrollment_unconfirmed", without(new_requests, confirmations, "training_request_id"), "training_request_id")
        .unionByName(gap("confirmation_unmatched", without(confirmations, matched, "notification_id"), "notification_id").distinct())
        .unionByName(gap("item_unwarned", without(notified, warned, "queue_id"), "queue_id"))
        .unionByName(gap("item_unreviewed", without(resolved, reviews, "training_request_id"), "queue_id"))
        .unionByName(gap("review_unresolved", without(reviews, resolved, "training_request_id"), "review_id"))
        .unionByName(gap("review_unaudited", without(new_reviews, audited_requests, "training_request_id"), "review_id"))
    )


def request_status_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    return request_status_timeline(Tables(spark, root))


def lapse_follow_up_job(spark: SparkSession, root: str) -> DataFrame:
    return lapse_follow_up(Tables(spark, root))


def workflow_trail_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return workflow_trail_gaps(Tables(spark, root))

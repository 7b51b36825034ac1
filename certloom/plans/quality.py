"""Integrity audits: the rules the training application enforces at write time, run as reports.

Each audit returns its findings instead of rejecting rows, so a whole extract
can be checked in one job.  Row rules are evaluated in a single pass per table
(an array of rule names per row, exploded and counted); key rules are
aggregates on the key; foreign keys are anti-joins against the parent keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.operators.ordered import islands_of_small_groups, spread
from certloom.plans.reports import EXTRACT_DATE, _d
from certloom.sources import views
from certloom.sources.tables import Tables

def request_rule_violations(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """First broken write-time rule per request: 50001 to 50004."""
    req = views.requests(t, "business_employee_id", "enrollment_date", "exam_date", "score")
    active = req.filter(F.col("status").isin(*c.ACTIVE_STATUSES))
    dup_pairs = (
        active.groupBy("business_employee_id", "code")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select("business_employee_id", "code", F.lit(True).alias("dup_pair"))
    )
    r = req.join(dup_pairs, ["business_employee_id", "code"], "left")
    score = F.col("score")
    err = (
        F.when(F.col("enrollment_date") > _d(as_of), 50001)
        .when(F.col("exam_date").isNotNull() & (F.col("exam_date") < F.col("enrollment_date")), 50002)
        .when(score.isNotNull() & ((score < 0) | (score > 100)), 50003)
        .when(F.col("status").isin(*c.ACTIVE_STATUSES) & F.col("dup_pair").isNotNull(), 50004)
    )
    return r.select("training_request_id", err.cast("int").alias("error_number")).filter(
        F.col("error_number").isNotNull()
    )


def active_uniqueness_violations(t: Mapping[str, DataFrame]) -> DataFrame:
    """(employee, course) pairs with more than one active request."""
    active = views.requests(t, "business_employee_id").filter(F.col("status").isin(*c.ACTIVE_STATUSES))
    return (
        active.groupBy("business_employee_id", F.col("code").alias("course_code"))
        .agg(F.count(F.lit(1)).alias("active_count"), F.min("training_request_id").alias("smallest_request_id"))
        .filter(F.col("active_count") > 1)
    )


def request_rules() -> list[tuple[str, Column]]:
    """Rules on the values of a training request, each with the condition that breaks it; nulls break none."""
    score = F.col("score")
    return [
        ("score_range", (score < 0) | (score > 100)),
        ("status_value", ~c.request_status("request_status").isin(*c.REQUEST_STATUSES)),
        ("exam_order", F.col("exam_date") < F.col("enrollment_date")),
        ("expiry_order", F.col("certification_expiry_date") < F.col("exam_date")),
    ]


def queue_rules() -> list[tuple[str, Column]]:
    return [("status_value", ~c.queue_status("queue_status").isin(*c.QUEUE_STATUSES))]


def notification_rules() -> list[tuple[str, Column]]:
    return [
        ("type_value", ~c.notification_type("notification_type").isin(*c.NOTIFICATION_TYPES)),
        ("message_blank", c.blank("message_text")),
        ("message_length", c.rtrim_length("message_text") > 500),
    ]


def review_rules() -> list[tuple[str, Column]]:
    decision = F.col("review_decision")
    return [
        ("decision_value", decision.isNotNull() & c.review_decision(decision).isNull()),
        ("reviewer_blank", c.blank("reviewed_by")),
        ("reviewer_length", c.rtrim_length("reviewed_by") > 100),
        ("notes_length", c.rtrim_length("review_notes") > 500),
    ]


def log_rules() -> list[tuple[str, Column]]:
    return [
        ("category_value", ~F.lower(F.trim("log_category")).isin("error", "audit", "warning")),
        ("message_length", c.rtrim_length("error_message") > 4000),
        ("procedure_length", c.rtrim_length("error_procedure") > 200),
    ]


def _rule_findings(df: DataFrame, table: str, key: Column, rules: list[tuple[str, Column]]) -> DataFrame:
    """Count rows per (rule, key) for every rule a row breaks, in one pass over ``df``."""
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (
        df.select(key.cast("string").alias("key_value"), F.explode(broken).alias("rule_name"))
        .groupBy("rule_name", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table).alias("table_name"), "rule_name", "key_value", "row_count")
    )


def row_constraint_violations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Check-constraint and length violations of the owned tables, per table, rule and key."""
    course = t["training_course"]
    course_rules = [
        ("validity_positive", F.col("validity_months") <= 0),
        ("code_blank", c.blank("course_code")),
        ("name_blank", c.blank("course_name")),
        ("code_length", c.rtrim_length("course_code") > 10),
        ("name_length", c.rtrim_length("course_name") > 100),
    ]
    parts = [
        _rule_findings(course, "training_course", F.col("course_code"), course_rules),
        _rule_findings(
            t["training_requests"], "training_requests", F.col("training_request_id"),
            [*request_rules(), ("code_length", c.rtrim_length("course_code") > 10)],
        ),
        _rule_findings(t["expired_certification_queue"], "expired_certification_queue", F.col("queue_id"), queue_rules()),
        _rule_findings(t["notification_log"], "notification_log", F.col("notification_id"), notification_rules()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_findings(df: DataFrame, table: str, rule: str, key: Column) -> DataFrame:
    # Nearly every key is a group of its own.
    return (
        spread(df.select(key.alias("key_value")), "key_value")
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule_name"), "key_value", "row_count")
    )


def _text(col: str) -> Column:
    return F.col(col).cast("string")


def unique_key_violations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Primary and unique key values held by more than one row (exact copies included)."""
    parts = [
        _key_findings(t["training_course"], "training_course", "primary_key", c.code_key("course_code")),
        _key_findings(t["training_requests"], "training_requests", "primary_key", _text("training_request_id")),
        _key_findings(t["department_training_requirement"], "department_training_requirement", "primary_key",
                      _text("requirement_id")),
        _key_findings(t["department_training_requirement"], "department_training_requirement",
                      "unique_department_course",
                      F.concat_ws("|", _text("department_id"), c.code_key("course_code"))),
        _key_findings(t["expired_certification_queue"], "expired_certification_queue", "primary_key",
                      _text("queue_id")),
        _key_findings(t["expired_certification_queue"], "expired_certification_queue", "unique_request",
                      _text("training_request_id")),
        _key_findings(t["notification_log"], "notification_log", "primary_key", _text("notification_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Referencing column of each table -> the table whose key it names.
REFERENCES = {
    "training_requests": {
        "course_code": "training_course", "business_employee_id": "employee", "department_id": "department",
    },
    "department_training_requirement": {"department_id": "department", "course_code": "training_course"},
    "expired_certification_queue": {
        "training_request_id": "training_requests", "business_employee_id": "employee", "course_code": "training_course",
    },
    "notification_log": {"business_employee_id": "employee"},
}
REFERENCED_KEYS = {
    "training_course": "course_code", "employee": "business_entity_id", "department": "department_id",
    "training_requests": "training_request_id",
}


def _key_text(col: str) -> Column:
    return c.code_key(col) if col == "course_code" else F.col(col).cast("string")


def foreign_key_violations(t: Mapping[str, DataFrame]) -> DataFrame:
    """References that point at no existing row, per foreign key and missing value.

    Each table is read once for all its references.  Rows are first counted per
    foreign key and value, so that a value held by very many rows is looked up once,
    and one anti-join against the keys of all referenced tables finds the missing ones.
    """
    counted, keys = [], []
    for table, columns in REFERENCES.items():
        held = [F.struct(F.lit(col).alias("rule_name"), F.lit(parent).alias("parent"), _key_text(col).alias("key_value"))
                for col, parent in columns.items()]
        rows = t[table].select(F.inline(F.array(*held))).filter("key_value is not null")
        counted.append(rows.groupBy(F.lit(table).alias("table_name"), *rows.columns).agg(F.count(F.lit(1)).alias("row_count")))
    for parent, key in REFERENCED_KEYS.items():
        keys.append(t[parent].select(F.lit(parent).alias("parent"), _key_text(key).alias("key_value")))
    found = reduce(DataFrame.unionByName, counted).join(reduce(DataFrame.unionByName, keys), ["parent", "key_value"], "left_anti")
    return found.select("table_name", "rule_name", "key_value", "row_count")


def written_log_violations(t: Mapping[str, DataFrame]) -> DataFrame:
    """Broken keys, references, allowed values and lengths in the review table and the error log.

    Works on the tables of an extract and on those that a write job has left.
    """
    reviews, log = t["certification_release_review"], t["error_log"]
    known = t["training_requests"].select("training_request_id")
    orphans = reviews.filter(F.col("training_request_id").isNotNull()).join(known, "training_request_id", "left_anti")
    review_table, log_table = "certification_release_review", "error_log"
    return (
        _key_findings(reviews, review_table, "primary_key", _text("review_id"))
        .unionByName(_rule_findings(orphans, review_table, F.col("review_id"), [("request_unknown", F.lit(True))]))
        .unionByName(_rule_findings(reviews, review_table, F.col("review_id"), review_rules()))
        .unionByName(_key_findings(log, log_table, "primary_key", _text("error_log_id")))
        .unionByName(_rule_findings(log, log_table, F.col("error_log_id"), log_rules()))
    )


OPEN_END = dt.date(9999, 12, 31)


def history_interval_anomalies(t: Mapping[str, DataFrame]) -> DataFrame:
    """Employees whose department history is inconsistent.

    Overlaps are found without pairing rows: intervals of an employee are
    merged into runs (a row joins the run when it starts on or before the
    largest end seen so far), and a run of two or more rows is an overlap.
    """
    hist = t["employee_department_history"].select(
        "business_entity_id", "start_date", F.coalesce("end_date", F.lit(OPEN_END)).alias("end_at"),
        F.col("end_date").isNull().alias("is_open"),
    )
    runs = islands_of_small_groups(hist, ["business_entity_id"], "start_date", "end_at", lambda m: m, island_col="run")
    per_run = runs.groupBy("business_entity_id", "run").agg(F.count(F.lit(1)).alias("n"))
    overlap = per_run.filter(F.col("n") > 1).select("business_entity_id").distinct().withColumn(
        "anomaly", F.lit("overlap")
    )
    open_rows = hist.groupBy("business_entity_id").agg(F.count_if("is_open").alias("open_rows"))
    two_open = open_rows.filter(F.col("open_rows") > 1).select(
        "business_entity_id", F.lit("two_open").alias("anomaly")
    )
    emp = t["employee"].select("business_entity_id", "current_flag").join(open_rows, "business_entity_id", "left")
    opened = F.coalesce(F.col("open_rows"), F.lit(0)) > 0
    no_open = emp.filter(F.col("current_flag") & ~opened).select(
        "business_entity_id", F.lit("no_open_current").alias("anomaly")
    )
    open_former = emp.filter(~F.col("current_flag") & opened).select(
        "business_entity_id", F.lit("open_former").alias("anomaly")
    )
    return two_open.unionByName(overlap).unionByName(no_open).unionByName(open_former)


def request_department_mismatch(t: Mapping[str, DataFrame]) -> DataFrame:
    """Requests whose stored department differs from the one in effect on the enrollment date.

    History rows are expanded into the calendar years they cover (clipped to
    the span of enrollment dates), and each request meets only the rows of its
    employee that overlap its enrollment year: an equi-join on (employee,
    year) instead of pairing a request with the employee's whole history.
    The best covering row (latest start, then smallest department) is a max
    aggregate per request.
    """
    req = views.requests(t, "business_employee_id", "enrollment_date", "department_id").filter(
        F.col("department_id").isNotNull()
    ).select(
        "training_request_id", "business_employee_id", "enrollment_date",
        F.col("department_id").alias("stored_department_id"),
    )
    span = req.agg(F.min("enrollment_date").alias("lo"), F.max("enrollment_date").alias("hi")).first()
    hist = t["employee_department_history"]
    # After the last start or end date in the history, only open rows cover a
    # day, exactly as on the day after it: lookups beyond it use that day's
    # year, so a stray far-future enrollment does not stretch the calendar.
    edge = hist.agg(F.max(F.greatest("start_date", F.coalesce("end_date", "start_date"))).alias("b")).first()["b"]
    if span["lo"] is None or edge is None:
        return req.select(
            "training_request_id", "business_employee_id", "enrollment_date", "stored_department_id",
            F.lit(None).cast("bigint").alias("history_department_id"),
        )
    last_day = min(span["hi"], edge + dt.timedelta(days=1))
    lo, hi = _d(min(span["lo"], last_day)), _d(last_day)
    req = req.withColumn("month", F.trunc(F.least(F.col("enrollment_date"), hi), "year"))
    first = F.greatest(F.col("start_date"), lo)
    last = F.least(F.coalesce(F.col("end_date"), hi), hi)
    months = F.when(first <= last, F.sequence(F.trunc(first, "year"), F.trunc(last, "year"),
                                              F.expr("INTERVAL 1 YEAR")))
    hist = hist.select(
        F.col("business_entity_id").alias("business_employee_id"), "department_id", "start_date", "end_date",
        F.explode(months).alias("month"),
    )
    cover = (F.col("start_date") <= F.col("enrollment_date")) & (
        F.col("end_date").isNull() | (F.col("end_date") >= F.col("enrollment_date"))
    )
    joined = req.join(hist, ["business_employee_id", "month"], "left").withColumn(
        "cand", F.when(cover, F.struct(F.col("start_date"), (-F.col("department_id")).alias("neg")))
    )
    best = joined.groupBy(
        "training_request_id", "business_employee_id", "enrollment_date", "stored_department_id"
    ).agg(F.max("cand").alias("b"))
    out = best.select(
        "training_request_id", "business_employee_id", "enrollment_date", "stored_department_id",
        (-F.col("b.neg")).alias("history_department_id"),
    )
    return out.filter(
        F.col("history_department_id").isNull() | (F.col("history_department_id") != F.col("stored_department_id"))
    )


def stale_queue_items(t: Mapping[str, DataFrame]) -> DataFrame:
    """Open queue items whose employee has since started a new active request for the course."""
    items = views.queue(t).filter(F.col("status").isin(c.PENDING_REVIEW, c.NOTIFIED)).select(
        "queue_id", "training_request_id", "business_employee_id", "code", "expiry_date"
    )
    newer = views.requests(t, "business_employee_id", "enrollment_date").filter(F.col("status").isin(*c.ACTIVE_STATUSES)).select(
        "business_employee_id", "code", F.col("training_request_id").alias("newer_request_id"),
        "enrollment_date", F.col("status").alias("newer_status"),
    )
    j = items.join(newer, ["business_employee_id", "code"]).filter(
        (F.col("newer_request_id") != F.col("training_request_id"))
        & (F.col("enrollment_date") > F.col("expiry_date"))
    )
    best = j.groupBy("queue_id", "training_request_id").agg(
        F.min(F.struct("newer_request_id", "newer_status")).alias("b")
    )
    return best.select("queue_id", "training_request_id", "b.newer_request_id", "b.newer_status")


# ---------------------------------------------------------------- jobs over one extract

def request_rule_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return request_rule_violations(Tables(spark, root))


def active_uniqueness_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return active_uniqueness_violations(Tables(spark, root))


def row_constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return row_constraint_violations(Tables(spark, root))


def unique_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_key_violations(Tables(spark, root))


def foreign_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_violations(Tables(spark, root))


def history_interval_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    return history_interval_anomalies(Tables(spark, root))


def request_department_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    return request_department_mismatch(Tables(spark, root))


def stale_queue_items_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_queue_items(Tables(spark, root))


def written_log_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return written_log_violations(Tables(spark, root))

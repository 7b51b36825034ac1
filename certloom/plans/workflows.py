"""Batch workflows: enrollments, exam results, expiry sweeps, notifications and reviews.

The training application applies these calls one at a time.  Here each workflow takes a
whole table of logged calls (or the whole queue) and decides every call in one
plan: rules are ordered ``when`` chains, conflicts between calls of one batch
are settled with per-key minimum aggregates (the lowest call id wins, as if the
calls had run in order), and new surrogate keys come from the range-bucketed
``assign_ids`` so no task numbers all rows.

Every workflow returns a ``WorkflowResult``: the decision rows the job reports
plus the table changes it makes (new snapshots, rows to append).  The
``*_job`` functions write those changes below a fresh folder under the
session's checkpoint root and return the decision rows read back, so the
reported result is exactly what was written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.operators.changes import (
    apply_defaults, delete_restricted, status_change_message, update_by_key, wall_clock,
)
from certloom.operators.ordered import assign_ids, max_id, running_sums
from certloom.plans.compliance import department_gaps, missing_enrollments
from certloom.plans.reports import EXTRACT_DATE, _d, current_department
from certloom.session import new_run_dir, reliable_checkpoint
from certloom.sources import views
from certloom.sources.tables import Tables, write_snapshot

RUN_TIME = dt.datetime(2025, 7, 1, 0, 0)
DEFAULT_ACTOR = "certloom"


@dataclass
class WorkflowResult:
    """What a workflow decided (``result``) and the table changes it makes."""

    result: DataFrame
    snapshots: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)


def _ts(value: dt.datetime) -> Column:
    """A wall-clock time, whatever the session's time zone."""
    return wall_clock(value)


def write_result(spark: SparkSession, label: str, out: WorkflowResult) -> DataFrame:
    """Persist a workflow's changes in a new run folder and return its result read back.

    Changed tables are written as complete new snapshots (``<table>``); log and
    queue additions as ``<table>_append`` folders holding only the new rows.
    Nothing is written over an input.
    """
    run = new_run_dir(spark, label)
    for name, df in out.snapshots.items():
        write_snapshot(df, f"{run}/{name}")
    for name, df in out.appends.items():
        write_snapshot(df, f"{run}/{name}_append")
    return write_snapshot(out.result, f"{run}/result")


# ---------------------------------------------------------------- log rows

def error_rows(rejects: DataFrame, procedure: str, order: list[str], now: dt.datetime, start_after: int = 0) -> DataFrame:
    """Error-log rows for rejected calls: number, message and procedure; no line number."""
    rows = rejects.select(
        *order,
        F.col("error_number").cast("int").alias("error_number"),
        F.col("error_message").alias("error_message"),
    )
    rows = assign_ids(rows, order, "error_log_id", start_after)
    return rows.select(
        "error_log_id", "error_number", "error_message", F.lit(procedure).alias("error_procedure"),
        F.lit(None).cast("int").alias("error_line"), F.lit("Error").alias("log_category"),
        _ts(now).alias("logged_date"),
    )


def ranked_calls(v: DataFrame) -> DataFrame:
    """Add two numberings by call id in one range-bucketed pass.

    ``_acc_rank`` numbers accepted calls 1, 2, ... (new requests, reviews and
    notifications take consecutive ids from it); ``_call_rank`` numbers every
    call, which keeps log ids of different calls apart.  The bucketing step
    checkpoints the verdicts, so the several outputs built from them read the
    stored rows instead of re-deciding the calls.
    """
    v = v.withColumn("_one", F.lit(1)).withColumn("_acc", F.col("error_number").isNull().cast("int"))
    v = running_sums(v, [], ["call_id"], ["_one", "_acc"], prefix="_before")
    return reliable_checkpoint(v.select(
        *[c for c in v.columns if c not in ("_one", "_acc", "_before_one", "_before_acc")],
        (F.col("_before_one") + 1).alias("_call_rank"),
        F.when(F.col("_acc") == 1, F.col("_before_acc") + 1).alias("_acc_rank"),
    ))


def log_rows(
    rows: DataFrame, category: str, procedure: str | None, now: dt.datetime, keep: list[str] | None = None
) -> DataFrame:
    """Error-log rows from (error_log_id, error_number, error_message) rows."""
    return rows.select(
        *(keep or []), F.col("error_log_id").cast("bigint").alias("error_log_id"),
        F.col("error_number").cast("int").alias("error_number"), "error_message",
        F.lit(procedure).cast("string").alias("error_procedure"), F.lit(None).cast("int").alias("error_line"),
        F.lit(category).alias("log_category"), _ts(now).alias("logged_date"),
    )


def _new_requests_snapshot(req: DataFrame, changes: DataFrame, cols: list[str]) -> DataFrame:
    """Requests (one per id) with the columns in ``cols`` replaced where ``changes`` has the id."""
    return update_by_key(req, changes, ["training_request_id"], cols)


# ---------------------------------------------------------------- enrollments

ENROLL_MESSAGES = {
    51001: "Employee and course are required.",
    51002: "Employee does not exist or is not a current employee.",
    51003: "Course does not exist.",
    51004: "Enrollment date cannot be in the future.",
    51005: "Employee already has an active request for this course.",
    547: "Department does not exist.",
}


def _message(codes: dict[int, str]) -> Column:
    out = None
    for code, text in codes.items():
        cond = F.col("error_number") == code
        out = F.when(cond, text) if out is None else out.when(cond, text)
    return out


def enrollment_calls(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """The enrollment calls, one row per call id, with the canonical course code as ``code``."""
    asked = ["called_at", "business_employee_id", "course_code", "department_id", "enrollment_date"]
    return read_enrollment_calls(views.calls(t, "enroll_employee", "EXECUTE", *asked), as_of)


def read_enrollment_calls(calls: DataFrame, as_of: dt.date) -> DataFrame:
    return calls.select(
        "call_id", "called_at", "business_employee_id", "course_code", "department_id",
        F.coalesce(F.col("enrollment_date"), _d(as_of)).alias("enrollment_date"),
        c.code_key("course_code").alias("code"),
    )


def active_pairs(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each (business_employee_id, code) with an active request."""
    active = views.requests(t, "business_employee_id").filter(F.col("status").isin(*c.ACTIVE_STATUSES))
    return active.select("business_employee_id", "code").distinct()


def check_enrollments(
    t: Mapping[str, DataFrame], calls: DataFrame, active: DataFrame, as_of: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Add what the tables alone say about each call, whatever the other calls are.

    ``first_error`` is the first rule that the call breaks, and ``department_fits``
    tells whether its department exists, which is checked last of all.
    """
    emp = t["employee"].select(F.col("business_entity_id").alias("business_employee_id"), "current_flag")
    course = views.courses(t).select("code", F.lit(True).alias("course_known"))
    dept = views.departments(t).select("department_id", F.lit(True).alias("dept_known"))
    j = (
        calls.join(emp, "business_employee_id", "left")
        .join(course, "code", "left")
        .join(dept, "department_id", "left")
        .join(active.withColumn("has_active", F.lit(True)), ["business_employee_id", "code"], "left")
    )
    first = (
        F.when(F.col("business_employee_id").isNull() | F.col("course_code").isNull(), 51001)
        .when(~F.coalesce(F.col("current_flag"), F.lit(False)), 51002)
        .when(F.col("course_known").isNull(), 51003)
        .when(F.col("enrollment_date") > _d(as_of), 51004)
        .when(F.col("has_active").isNotNull(), 51005)
    )
    fits = F.col("department_id").isNull() | F.col("dept_known").isNotNull()
    return j.withColumns({"first_error": first, "department_fits": fits}).drop(
        "current_flag", "course_known", "dept_known", "has_active"
    )


def enrollment_verdicts(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Each enrollment call with its first failing rule (null when accepted).

    Within the batch, the lowest accepted call id takes an (employee, course)
    pair and later calls for it get 51005, which equals running the calls one
    by one in call order.
    """
    j = check_enrollments(t, enrollment_calls(t, as_of), active_pairs(t), as_of)
    winners = (
        j.filter(F.col("first_error").isNull() & F.col("department_fits"))
        .groupBy("business_employee_id", "code")
        .agg(F.min("call_id").alias("_winner"))
    )
    j = j.join(winners, ["business_employee_id", "code"], "left")
    err = (
        F.when(F.col("first_error").isNotNull(), F.col("first_error"))
        .when(F.col("_winner").isNotNull() & (F.col("call_id") > F.col("_winner")), 51005)
        .when(~F.col("department_fits"), 547)
    )
    return j.withColumn("error_number", err.cast("int")).drop("first_error", "department_fits", "_winner")


DECISION_COLUMNS = ["call_id", "business_employee_id", "code", "enrollment_date", "department_id", "error_number"]


def decide_enrollments(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Verdicts of the enrollment calls in ``t`` with the department each request will carry.

    A supplied department is kept; otherwise the employee's current one (may
    be null).  Columns: ``DECISION_COLUMNS``.
    """
    v = enrollment_verdicts(t, as_of)
    cur = current_department(t).select(
        F.col("business_entity_id").alias("business_employee_id"), F.col("department_id").alias("_home")
    )
    v = v.join(cur, "business_employee_id", "left").withColumn(
        "department_id", F.coalesce(F.col("department_id"), F.col("_home"))
    )
    return v.select(*DECISION_COLUMNS)


def enroll_employees(
    t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE, now: dt.datetime = RUN_TIME
) -> WorkflowResult:
    """Validate enrollment calls; accepted ones become Pending requests with confirmations.

    Ids follow the call-id order of all accepted calls.
    """
    v = ranked_calls(decide_enrollments(t, as_of))
    base_request = max_id(t["training_requests"], "training_request_id")
    base_note = max_id(t["notification_log"], "notification_id")
    v = v.withColumn("training_request_id", F.lit(base_request) + F.col("_acc_rank"))
    v = v.withColumn("notification_id", F.lit(base_note) + F.col("_acc_rank"))
    result = v.select(
        "call_id", "error_number", "training_request_id", F.col("code").alias("course_code"), "enrollment_date",
        "department_id",
    )
    rejects = v.filter(F.col("error_number").isNotNull()).select(
        F.col("_call_rank").alias("error_log_id"), "error_number", _message(ENROLL_MESSAGES).alias("error_message"),
    )
    ok = v.filter(F.col("error_number").isNull())
    return WorkflowResult(result, appends={
        "training_requests": enrolled_requests(ok, now), "notification_log": enrollment_confirmations(ok, now),
        "error_log": log_rows(rejects, "Error", "enroll_employee", now),
    })


def _confirmation_text(code: str) -> Column:
    return F.concat(F.lit("Enrolled in course "), F.col(code), F.lit(" on "), c.fmt_date("enrollment_date"),
                    F.lit(". RequestID="), F.col("training_request_id").cast("string"))


def enrolled_requests(accepted: DataFrame, now: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """The Pending requests of accepted calls, which carry their ``training_request_id``."""
    rows = accepted.select(
        *keep, "training_request_id", "business_employee_id", F.col("code").alias("course_code"), "enrollment_date",
        "department_id",
    )
    return apply_defaults(rows, "training_requests", now, keep=keep)


def enrollment_confirmations(accepted: DataFrame, now: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """The confirmations of accepted calls, which carry their ``notification_id`` and ``training_request_id``."""
    return accepted.select(
        *keep, "notification_id", "business_employee_id", F.lit(c.ENROLLMENT_CONFIRMATION).alias("notification_type"),
        _confirmation_text("code").alias("message_text"), _ts(now).alias("sent_date"),
    )


def enrollment_rejection_summary(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Enrollment calls counted by outcome (error number, null when accepted)."""
    return enrollment_verdicts(t, as_of).groupBy("error_number").agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("business_employee_id").alias("employees"),
        F.min("called_at").alias("first_call"),
        F.max("called_at").alias("last_call"),
    )


# ---------------------------------------------------------------- exam results

def exam_result_calls(t: Mapping[str, DataFrame]) -> DataFrame:
    """The exam-result update calls with the rule each one breaks as ``error_message``, null when accepted."""
    given = ["login", "training_request_id", "exam_date", "score", "request_status", "certification_expiry_date"]
    calls = views.calls(t, "training_requests", "UPDATE", *given).select(
        "call_id", "login", "training_request_id", "exam_date", "score",
        F.col("request_status").alias("call_status"), F.col("certification_expiry_date").alias("call_expiry"),
    )
    known = views.requests(t, "enrollment_date").select(
        "training_request_id", "enrollment_date", "code", F.col("status").alias("old_status")
    )
    j = calls.join(known, "training_request_id", "left")
    score = F.col("score")
    err = (
        F.when(F.col("enrollment_date").isNull(), F.lit("unknown request"))
        .when(F.col("exam_date").isNull() | score.isNull(), F.lit("exam date and score are required"))
        .when(F.col("exam_date") < F.col("enrollment_date"), F.lit("exam date is before the enrollment date"))
        .when((score < 0) | (score > 100), F.lit("score must be between 0 and 100"))
    )
    return j.withColumn("error_message", err)


def applied_exam_results(calls: DataFrame) -> DataFrame:
    """Of the accepted calls for a request, the one with the highest id: it applies."""
    accepted = calls.filter(F.col("error_message").isNull())
    last = accepted.groupBy("training_request_id").agg(F.max("call_id").alias("call_id"))
    return accepted.join(last, ["training_request_id", "call_id"])


def record_exam_results(t: Mapping[str, DataFrame], now: dt.datetime = RUN_TIME) -> WorkflowResult:
    """Apply exam-result update calls: exam date, score, status and expiry; audit status changes.

    The accepted call with the highest id per request applies.  Each call
    yields at most one log row (an audit row for an applied status change or
    an error row for a rejection), so log ids come from the call's rank.
    """
    j = exam_result_calls(t)
    j = ranked_calls(j.withColumn("error_number", F.when(F.col("error_message").isNotNull(), F.lit(-1)).cast("int")))
    applied = applied_exam_results(j)
    score = F.col("score")
    validity = views.courses(t).select("code", "validity_months")
    applied = applied.join(validity, "code", "left")
    given = F.col("call_status").isNotNull() & ~c.blank("call_status")
    new_status = F.when(given, c.request_status("call_status")).when(
        score >= F.lit(70).cast("decimal(5,2)"), F.lit(c.COMPLETED)
    ).otherwise(F.lit(c.FAILED))
    applied = applied.withColumn("request_status", new_status)
    expiry = F.when(F.col("call_expiry").isNotNull(), F.col("call_expiry")).when(
        F.col("request_status") == c.COMPLETED, F.add_months(F.col("exam_date"), F.col("validity_months"))
    )
    applied = applied.withColumn("certification_expiry_date", expiry)
    result = applied.select("training_request_id", "exam_date", "score", "request_status", "certification_expiry_date")

    snapshot = _new_requests_snapshot(
        views.requests(t).select(*t["training_requests"].columns), result,
        ["exam_date", "score", "request_status", "certification_expiry_date"],
    )
    changed = applied.filter(~F.col("old_status").eqNullSafe(F.col("request_status"))).select(
        F.col("_call_rank").alias("error_log_id"), F.lit(None).cast("int").alias("error_number"),
        status_change_message(F.col("training_request_id"), F.col("old_status"), F.col("request_status"),
                              F.col("login")).alias("error_message"),
    )
    rejects = j.filter(F.col("error_message").isNotNull()).select(
        F.col("_call_rank").alias("error_log_id"), F.lit(None).cast("int").alias("error_number"), "error_message"
    )
    log = log_rows(changed, "Audit", None, now).unionByName(log_rows(rejects, "Error", "record_exam_results", now))
    return WorkflowResult(result, snapshots={"training_requests": snapshot}, appends={"error_log": log})


# ---------------------------------------------------------------- expiry sweep

def expiry_sweep(
    t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE, now: dt.datetime = RUN_TIME,
    actor: str = DEFAULT_ACTOR,
) -> WorkflowResult:
    """Expire lapsed Completed certificates, then queue every lapsed request never queued.

    Audit rows and new queue items are both numbered by request id, so one
    running-sum pass over the affected requests numbers both.
    """
    req = views.requests(t)
    exp = F.col("certification_expiry_date")
    lapsed = (F.col("status") == c.COMPLETED) & (exp < _d(as_of))
    swept = req.withColumn("new_status", F.when(lapsed, F.lit(c.EXPIRED)).otherwise(F.col("status")))
    stored = F.when(lapsed, F.lit(c.EXPIRED)).otherwise(F.col("request_status"))
    snapshot = req.withColumn("request_status", stored).select(*t["training_requests"].columns)

    queued = t["expired_certification_queue"].select("training_request_id").distinct().withColumn(
        "_queued", F.lit(True)
    )
    due = F.col("new_status").isin(c.EXPIRED, c.COMPLETED, c.FAILED) & (exp < _d(as_of)) & F.col("_queued").isNull()
    touched = (
        swept.filter(exp < _d(as_of))
        .join(queued, "training_request_id", "left")
        .select(
            "training_request_id", "business_employee_id", "code", exp.alias("expiry_date"), "status",
            "new_status", lapsed.cast("int").alias("_lapsed"), due.cast("int").alias("_due"),
        )
        .filter((F.col("_lapsed") == 1) | (F.col("_due") == 1))
    )
    ranked = running_sums(touched, [], ["training_request_id"], ["_lapsed", "_due"], prefix="_before")
    audit = log_rows(
        ranked.filter(F.col("_lapsed") == 1).select(
            (F.col("_before_lapsed") + 1).alias("error_log_id"), F.lit(None).cast("int").alias("error_number"),
            status_change_message(F.col("training_request_id"), F.col("status"), F.col("new_status"),
                                  F.lit(actor)).alias("error_message"),
        ),
        "Audit", None, now,
    )
    base_queue = max_id(t["expired_certification_queue"], "queue_id")
    result = ranked.filter(F.col("_due") == 1).select(
        (F.lit(base_queue) + F.col("_before_due") + 1).cast("bigint").alias("queue_id"), "training_request_id",
        "business_employee_id", F.col("code").alias("course_code"), "expiry_date",
        F.datediff(_d(as_of), F.col("expiry_date")).alias("days_overdue"),
        F.lit(c.PENDING_REVIEW).alias("queue_status"), _ts(now).alias("queued_date"),
    )
    return WorkflowResult(
        result, snapshots={"training_requests": snapshot},
        appends={"expired_certification_queue": result, "error_log": audit},
    )


def rebuild_queue_history(
    t: Mapping[str, DataFrame], first_run: dt.date = dt.date(2019, 2, 1), last_run: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Replay the monthly sweep on the 1st of every month from an empty queue, in closed form.

    A run on day d queues every eligible request whose expiry is before d and
    that no earlier run queued, so each request lands in the first run after
    its expiry: the 1st of the month following the expiry month (never before
    the first run).  No loop over runs is needed; queue ids number the items
    by (run date, request id).
    """
    req = views.requests(t, "certification_expiry_date")
    exp = F.col("certification_expiry_date")
    due = req.filter(F.col("status").isin(c.EXPIRED, c.COMPLETED, c.FAILED) & (exp < _d(last_run)))
    run_date = F.greatest(F.add_months(F.trunc(exp, "month"), 1), _d(first_run))
    items = due.select(
        "training_request_id", run_date.alias("run_date"), F.datediff(run_date, exp).alias("days_overdue")
    ).filter(F.col("run_date") <= _d(last_run))
    return assign_ids(items, ["run_date", "training_request_id"], "queue_id")


# ---------------------------------------------------------------- notifications

def notify_expiry_queue(t: Mapping[str, DataFrame], now: dt.datetime = RUN_TIME) -> WorkflowResult:
    """One expiry warning per queue item awaiting review; those items become Notified."""
    q = views.queue(t)
    waiting = q.filter(F.col("status") == c.PENDING_REVIEW)
    msg = F.concat(
        F.lit("Certification for "), F.col("code"), F.lit(" expired on "), c.fmt_date("expiry_date"), F.lit(" ("),
        F.col("days_overdue").cast("string"), F.lit(" days overdue). QueueID="), F.col("queue_id").cast("string"),
    )
    rows = waiting.select(
        "queue_id", (-F.col("days_overdue")).alias("_neg_overdue"), "business_employee_id",
        F.lit(c.EXPIRY_WARNING).alias("notification_type"), msg.alias("message_text"),
    )
    ided = assign_ids(rows, ["_neg_overdue", "queue_id"], "notification_id",
                      max_id(t["notification_log"], "notification_id"))
    result = ided.select(
        "queue_id", "notification_id", "business_employee_id", "notification_type", "message_text",
        _ts(now).alias("sent_date"),
    )
    snapshot = q.select(
        *[F.when(F.col("status") == c.PENDING_REVIEW, F.lit(c.NOTIFIED)).otherwise(F.col("queue_status"))
          .alias("queue_status") if n == "queue_status" else F.col(n)
          for n in t["expired_certification_queue"].columns]
    )
    return WorkflowResult(
        result, snapshots={"expired_certification_queue": snapshot},
        appends={"notification_log": result.drop("queue_id")},
    )


def notify_department_gaps(
    t: Mapping[str, DataFrame], department_name: str | None = None, now: dt.datetime = RUN_TIME
) -> WorkflowResult:
    """One warning per department with gaps, or for one department, addressed to its smallest employee with a gap."""
    gaps = department_gaps(t, department_name)
    msg = F.concat(
        F.lit("Department ["), F.col("department_name"), F.lit("] has "), F.col("missing_count").cast("string"),
        F.lit(" missing required training enrollment(s). Please review compliance."),
    )
    rows = gaps.select(
        "department_id", "department_name", "missing_count",
        F.col("sample_employee_id").alias("business_employee_id"), msg.alias("message_text"),
        F.lower("department_name").alias("_name_key"),
    )
    ided = assign_ids(rows, ["_name_key", "department_id"], "notification_id",
                      max_id(t["notification_log"], "notification_id"))
    result = ided.select(
        "department_id", "notification_id", "department_name", "missing_count", "business_employee_id",
        "message_text",
    )
    log = result.select(
        "notification_id", "business_employee_id", F.lit(c.EXPIRY_WARNING).alias("notification_type"),
        "message_text", _ts(now).alias("sent_date"),
    )
    return WorkflowResult(result, appends={"notification_log": log})


def enroll_department_gaps(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> WorkflowResult:
    """Enroll current staff in every course their departments require and no active request covers.

    Each missing pair becomes one Pending request with its confirmation, so a
    second run finds nothing to add.
    """
    now = dt.datetime.combine(as_of, dt.time())
    home = current_department(t).select(F.col("business_entity_id").alias("business_employee_id"), "department_id")
    pairs = missing_enrollments(t).join(home, "business_employee_id", "left")
    ranked = reliable_checkpoint(assign_ids(pairs, ["business_employee_id", "course_code"], "_place"))
    result = ranked.select(
        (F.col("_place") + max_id(t["training_requests"], "training_request_id")).alias("training_request_id"),
        "business_employee_id", "course_code", _d(as_of).alias("enrollment_date"), "department_id",
        (F.col("_place") + max_id(t["notification_log"], "notification_id")).alias("notification_id"),
    ).withColumn("message_text", _confirmation_text("course_code"))
    notes = result.select(
        "notification_id", "business_employee_id", F.lit(c.ENROLLMENT_CONFIRMATION).alias("notification_type"),
        "message_text", _ts(now).alias("sent_date"),
    )
    requests = apply_defaults(result.drop("notification_id", "message_text"), "training_requests", now)
    return WorkflowResult(result, appends={"training_requests": requests, "notification_log": notes})


def re_enroll_after_review(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> WorkflowResult:
    """Enroll employees whose latest review for a course decided Re-Enroll and who have not enrolled since.

    Only current employees and existing courses count, and an active request rules a
    new one out, so a second run adds nothing.
    """
    now = dt.datetime.combine(as_of, dt.time())
    requests = views.requests(t, "business_employee_id", "enrollment_date")
    decision = c.review_decision("review_decision").alias("decision")
    review = F.struct("review_id", decision, F.to_date("review_date").alias("day"))
    pair = ["business_employee_id", "code"]
    latest = (
        t["certification_release_review"].select("training_request_id", review.alias("review"))
        .join(requests.select("training_request_id", *pair), "training_request_id")
        .groupBy(*pair).agg(F.max("review").alias("review")).filter("review.decision = 'Re-Enroll'")
    )
    so_far = requests.groupBy(*pair).agg(
        F.bool_or(F.col("status").isin(*c.ACTIVE_STATUSES)).alias("active"), F.max("enrollment_date").alias("last_enrollment")
    )
    staff = views.current_employees(t).select(F.col("business_entity_id").alias("business_employee_id"))
    home = current_department(t).select(F.col("business_entity_id").alias("business_employee_id"), "department_id")
    open_pairs = (
        latest.join(so_far, pair).filter("not active and last_enrollment < review.day")
        .join(staff, "business_employee_id", "left_semi").join(views.courses(t), "code", "left_semi")
        .join(home, "business_employee_id", "left")
    )
    placed = reliable_checkpoint(assign_ids(open_pairs, pair, "_place")).withColumns({
        "training_request_id": F.col("_place") + max_id(t["training_requests"], "training_request_id"),
        "notification_id": F.col("_place") + max_id(t["notification_log"], "notification_id"),
        "enrollment_date": _d(as_of),
    })
    result = placed.select(
        "training_request_id", "business_employee_id", F.col("code").alias("course_code"), "enrollment_date",
        "department_id", "review.review_id",
    )
    return WorkflowResult(result, appends={
        "training_requests": enrolled_requests(placed, now), "notification_log": enrollment_confirmations(placed, now),
    })


# ---------------------------------------------------------------- reviews

REVIEW_MESSAGES = {
    51201: "Queue item, decision and reviewer are required.",
    51202: "Decision must be Re-Enroll, Waived or Terminated.",
    51203: "Reviewer cannot be blank.",
    51204: "Queue item does not exist.",
    51205: "Queue item is already resolved.",
    2601: "Waiver would create a second active request for the employee and course.",
}
DECISION_STATUS = {"Re-Enroll": c.EXPIRED, "Waived": c.COMPLETED, "Terminated": c.FAILED}
DECISION_NOTICE = {"Re-Enroll": c.RE_ENROLL, "Waived": c.EXPIRY_WARNING, "Terminated": c.FAILED_EXAM}
# Notification text per decision; the course code and queue id follow.
DECISION_TEXT = {
    "Re-Enroll": "Re-enrollment required for course ",
    "Waived": "Certification requirement waived for course ",
    "Terminated": "Certification marked Terminated for course ",
}


def _by_decision(mapping: dict[str, str]) -> Column:
    out = None
    for k, v in mapping.items():
        cond = F.col("review_decision") == k
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return out


def review_verdicts(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each review call with its first failing rule, checked against the tables as read."""
    given = ["login", "queue_id", "review_decision", "review_notes", "reviewed_by"]
    calls = views.calls(t, "process_certification_review", "EXECUTE", *given).select(
        "call_id", "login", "queue_id", F.col("review_decision").alias("raw_decision"),
        c.review_decision("review_decision").alias("review_decision"), "review_notes", "reviewed_by",
    )
    q = views.queue(t).select(
        "queue_id", F.col("training_request_id").alias("item_request_id"),
        F.col("business_employee_id").alias("item_employee_id"), F.col("code").alias("item_code"),
        F.col("status").alias("item_status"),
    )
    j = calls.join(q, "queue_id", "left")
    base = (
        F.when(F.col("queue_id").isNull() | F.col("raw_decision").isNull() | F.col("reviewed_by").isNull(), 51201)
        .when(F.col("review_decision").isNull(), 51202)
        .when(c.blank("reviewed_by"), 51203)
        .when(F.col("item_request_id").isNull(), 51204)
        .when(F.col("item_status") == c.RESOLVED, 51205)
    )
    j = j.withColumn("_base", base)
    first_per_item = j.filter(F.col("_base").isNull()).groupBy("queue_id").agg(F.min("call_id").alias("_item_first"))
    j = j.join(first_per_item, "queue_id", "left")
    j = j.withColumn(
        "_e5", F.when(F.col("_base").isNotNull(), F.col("_base")).when(F.col("call_id") > F.col("_item_first"), 51205)
    )
    # Only requests of pairs with a waiver are looked at, and copies don't change the smallest and largest id,
    # so the table is never shuffled for this.
    pair = ["item_employee_id", "item_code"]
    waivers = j.filter(F.col("_e5").isNull() & (F.col("review_decision") == "Waived"))
    active = t["training_requests"].filter(c.request_status().isin(*c.ACTIVE_STATUSES)).select(
        F.col("business_employee_id").alias("item_employee_id"), c.code_key("course_code").alias("item_code"),
        F.col("training_request_id").alias("_active_id"),
    )
    held = waivers.groupBy(*pair).agg(F.min("call_id").alias("_first")).join(active, pair, "left").groupBy(*pair).agg(
        F.min("_first").alias("_pair_first"), F.min("_active_id").alias("_lowest"), F.max("_active_id").alias("_highest")
    )
    j = j.join(held, pair, "left")
    has_other = (F.col("_lowest") != F.col("item_request_id")) | (F.col("_highest") != F.col("item_request_id"))
    err = (
        F.when(F.col("_e5").isNotNull(), F.col("_e5"))
        .when((F.col("review_decision") == "Waived") & (has_other | (F.col("call_id") > F.col("_pair_first"))), 2601)
    )
    return j.withColumn("error_number", err.cast("int")).drop(
        "_base", "_item_first", "_e5", "_pair_first", "_lowest", "_highest", "raw_decision"
    )


def process_certification_reviews(
    t: Mapping[str, DataFrame], now: dt.datetime = RUN_TIME, actor: str | None = None
) -> WorkflowResult:
    """Validate review calls and apply accepted decisions to five tables.

    Log ids: a call of rank k owns ids 2k - 1 (its review audit row or its
    error row) and 2k (the status-change audit row it caused).
    """
    v = review_verdicts(t)
    v = v.withColumn("new_request_status", F.when(F.col("error_number").isNull(), _by_decision(DECISION_STATUS)))
    v = ranked_calls(v)
    result = v.select("call_id", "queue_id", "review_decision", "error_number", "new_request_status")
    ok = v.filter(F.col("error_number").isNull())

    reviews = apply_defaults(
        ok.select(
            F.col("_acc_rank").alias("review_id"), F.col("item_request_id").alias("training_request_id"),
            "review_decision", "review_notes", F.trim("reviewed_by").alias("reviewed_by"),
        ),
        "certification_release_review", now,
    )

    q = views.queue(t)
    resolved = ok.select("queue_id").distinct().withColumn("_resolve", F.lit(True))
    queue_snapshot = q.join(resolved, "queue_id", "left").select(
        *[F.when(F.col("_resolve"), F.lit(c.RESOLVED)).otherwise(F.col("queue_status")).alias("queue_status")
          if n == "queue_status" else F.col(n) for n in t["expired_certification_queue"].columns]
    )

    req = views.requests(t)
    # A request can be reviewed through several queue items: each review changes
    # the status that the one before it left.
    in_order = Window.partitionBy("item_request_id").orderBy("call_id")
    steps = ok.select(
        F.col("item_request_id").alias("training_request_id"), F.col("new_request_status").alias("request_status"),
        "login", "_call_rank", F.lag("new_request_status").over(in_order).alias("status_before"),
        F.lead("call_id").over(in_order).isNull().alias("is_last"),
    )
    changes = steps.filter("is_last").select("training_request_id", "request_status")
    req_snapshot = _new_requests_snapshot(
        req.select(*t["training_requests"].columns), changes, ["request_status"]
    )

    base_note = max_id(t["notification_log"], "notification_id")
    notices = ok.select(
        (F.lit(base_note) + F.col("_acc_rank")).alias("notification_id"),
        F.col("item_employee_id").alias("business_employee_id"),
        _by_decision(DECISION_NOTICE).alias("notification_type"),
        F.concat(_by_decision(DECISION_TEXT), F.col("item_code"), F.lit(". QueueID="),
                 F.col("queue_id").cast("string")).alias("message_text"),
        _ts(now).alias("sent_date"),
    )

    review_audit = ok.select(
        (F.col("_call_rank") * 2 - 1).alias("error_log_id"), F.lit(None).cast("int").alias("error_number"),
        F.concat(F.lit("Review completed for QueueID="), F.col("queue_id").cast("string"), F.lit(" Decision="),
                 F.col("review_decision"), F.lit(" by "), F.trim("reviewed_by")).alias("error_message"),
    )
    old = t["training_requests"].select("training_request_id", c.request_status().alias("old_status"))
    status_audit = steps.join(old, "training_request_id").withColumn(
        "old_status", F.coalesce("status_before", "old_status")
    ).filter(
        ~F.col("old_status").eqNullSafe(F.col("request_status"))
    ).select(
        (F.col("_call_rank") * 2).alias("error_log_id"), F.lit(None).cast("int").alias("error_number"),
        status_change_message(F.col("training_request_id"), F.col("old_status"), F.col("request_status"),
                              F.lit(actor) if actor else F.col("login")).alias("error_message"),
    ).distinct()
    rejects = v.filter(F.col("error_number").isNotNull()).select(
        (F.col("_call_rank") * 2 - 1).alias("error_log_id"), "error_number",
        _message(REVIEW_MESSAGES).alias("error_message"),
    )
    log = (
        log_rows(review_audit.unionByName(status_audit), "Audit", None, now)
        .unionByName(log_rows(rejects, "Error", "process_certification_review", now))
    )
    return WorkflowResult(
        result,
        snapshots={"expired_certification_queue": queue_snapshot, "training_requests": req_snapshot},
        appends={"certification_release_review": reviews, "notification_log": notices, "error_log": log},
    )


# ---------------------------------------------------------------- direct queue updates

_LEVEL = {c.PENDING_REVIEW: 0, c.NOTIFIED: 1, c.RESOLVED: 2}


def _level(col: str) -> Column:
    out = None
    for name, lvl in _LEVEL.items():
        cond = F.col(col) == name
        out = F.when(cond, lvl) if out is None else out.when(cond, lvl)
    return out


def _status_of(level: Column) -> Column:
    out = None
    for name, lvl in _LEVEL.items():
        out = F.when(level == lvl, name) if out is None else out.when(level == lvl, name)
    return out


def apply_queue_status_updates(t: Mapping[str, DataFrame], now: dt.datetime = RUN_TIME) -> WorkflowResult:
    """Apply direct status updates per item in call order, accepting stays and single forward steps.

    Accepted moves only ever go one step forward, so an item's status before a
    call is fixed by two times: the first call asking for the next status, and
    the first later call asking for the one after.  Both are minimum
    aggregates per item, so no call has to wait for another's result.
    """
    calls = views.calls(t, "expired_certification_queue", "UPDATE", "queue_id", "queue_status").select(
        "call_id", "queue_id", c.canonical("queue_status", c.QUEUE_STATUSES, keep_other=False).alias("new_status")
    )
    q = views.queue(t).select("queue_id", F.col("status").alias("stored_status"), "queue_status")
    j = calls.join(q, "queue_id", "left").withColumn("_s0", _level("stored_status")).withColumn(
        "_req", _level("new_status")
    )
    t1 = j.filter(F.col("_req") == F.col("_s0") + 1).groupBy("queue_id").agg(F.min("call_id").alias("_t1"))
    j = j.join(t1, "queue_id", "left")
    t2 = j.filter((F.col("_req") == F.col("_s0") + 2) & (F.col("call_id") > F.col("_t1"))).groupBy("queue_id").agg(
        F.min("call_id").alias("_t2")
    )
    j = j.join(t2, "queue_id", "left")
    cur = (
        F.when(F.col("_t1").isNull() | (F.col("call_id") <= F.col("_t1")), F.col("_s0"))
        .when(F.col("_t2").isNull() | (F.col("call_id") <= F.col("_t2")), F.col("_s0") + 1)
        .otherwise(F.col("_s0") + 2)
    )
    exists = F.col("stored_status").isNotNull() | F.col("queue_status").isNotNull()
    j = j.withColumn("_cur", F.when(exists, cur))
    accepted = exists & F.col("_req").isNotNull() & F.col("_cur").isNotNull() & (
        (F.col("_req") == F.col("_cur")) | (F.col("_req") == F.col("_cur") + 1)
    )
    j = j.withColumn("accepted", F.coalesce(accepted, F.lit(False)))
    old = F.when(F.col("_cur").isNotNull(), _status_of(F.col("_cur"))).when(exists, F.col("stored_status"))
    result = j.select(
        "call_id", "queue_id", old.alias("old_status"), "new_status", "accepted",
        F.when(exists & ~F.col("accepted"), F.lit(50010)).cast("int").alias("error_number"),
    )
    final = j.filter(F.col("accepted")).groupBy("queue_id").agg(F.max("_req").alias("_final"))
    qs = views.queue(t).join(final, "queue_id", "left")
    snapshot = qs.select(
        *[F.when(F.col("_final").isNotNull(), _status_of(F.col("_final"))).otherwise(F.col("queue_status"))
          .alias("queue_status") if n == "queue_status" else F.col(n)
          for n in t["expired_certification_queue"].columns]
    )
    rejects = result.filter(~F.col("accepted")).select(
        "call_id", "error_number",
        F.when(F.col("error_number") == 50010, F.lit("Queue status may only stay or move one step forward."))
        .otherwise(F.lit("Unknown queue item or status.")).alias("error_message"),
    )
    errors = error_rows(rejects, "expired_certification_queue", ["call_id"], now)
    return WorkflowResult(result, snapshots={"expired_certification_queue": snapshot}, appends={"error_log": errors})


# ---------------------------------------------------------------- requirements and deletions

def add_department_requirements(t: Mapping[str, DataFrame], now: dt.datetime = RUN_TIME) -> WorkflowResult:
    """Insert requested (department, course) requirements once, for existing departments and courses."""
    calls = views.calls(t, "department_training_requirement", "INSERT", "department_id", "course_code").select(
        "call_id", "department_id", c.code_key("course_code").alias("code")
    )
    dept = views.departments(t).select("department_id")
    course = views.courses(t).select("code", "course_code")
    existing = views.requirements(t, required_only=False).select("department_id", "code").distinct()
    eligible = (
        calls.join(dept, "department_id", "left_semi")
        .join(course.select("code"), "code", "left_semi")
        .join(existing, ["department_id", "code"], "left_anti")
    )
    first = eligible.groupBy("department_id", "code").agg(F.min("call_id").alias("call_id"))
    inserted = assign_ids(
        first, ["call_id"], "requirement_id", max_id(t["department_training_requirement"], "requirement_id")
    )
    result = inserted.select(
        "call_id", "requirement_id", "department_id", F.col("code").alias("course_code"),
        F.lit(True).alias("is_required"), _ts(now).alias("created_date"),
    )
    added = apply_defaults(
        inserted.select("requirement_id", "department_id", F.col("code").alias("course_code")),
        "department_training_requirement", now,
    )
    snapshot = t["department_training_requirement"].unionByName(added)
    return WorkflowResult(result, snapshots={"department_training_requirement": snapshot})


def delete_training_requests(t: Mapping[str, DataFrame]) -> WorkflowResult:
    """Delete requested requests unless a queue item refers to them; report each id's outcome."""
    doomed = views.calls(t, "training_requests", "DELETE", "training_request_id")
    kept, result = delete_restricted(
        t["training_requests"], doomed, "training_request_id",
        [(t["expired_certification_queue"], "training_request_id")],
    )
    return WorkflowResult(result, snapshots={"training_requests": kept})


# ---------------------------------------------------------------- jobs over one extract

def enroll_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "enroll_employees", enroll_employees(Tables(spark, root)))


def enrollment_rejection_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_rejection_summary(Tables(spark, root))


def record_exam_results_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "record_exam_results", record_exam_results(Tables(spark, root)))


def expiry_sweep_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "expiry_sweep", expiry_sweep(Tables(spark, root)))


def rebuild_queue_history_job(spark: SparkSession, root: str) -> DataFrame:
    return rebuild_queue_history(Tables(spark, root))


def notify_expiry_queue_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "notify_expiry_queue", notify_expiry_queue(Tables(spark, root)))


def notify_department_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "notify_department_gaps", notify_department_gaps(Tables(spark, root)))


def enroll_department_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "enroll_department_gaps", enroll_department_gaps(Tables(spark, root)))


def re_enroll_after_review_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "re_enroll_after_review", re_enroll_after_review(Tables(spark, root)))


def process_certification_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "process_certification_reviews", process_certification_reviews(Tables(spark, root)))


def apply_queue_status_updates_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "apply_queue_status_updates", apply_queue_status_updates(Tables(spark, root)))


def add_department_requirements_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "add_department_requirements", add_department_requirements(Tables(spark, root)))


def delete_training_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return write_result(spark, "delete_training_requests", delete_training_requests(Tables(spark, root)))

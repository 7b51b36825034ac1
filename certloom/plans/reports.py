"""Reports over requests, employees and departments.

Each report is a pure function from the tables (and its parameters) to a lazy
DataFrame; the ``*_job(spark, root)`` functions load an extract from ``root``
and run the report with the extract's standard parameters.  How small
catalogs are joined is left to Spark; the request table is only ever shuffled on
employee or request keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.operators.changes import latest_entries
from certloom.sources import views
from certloom.sources.tables import Tables

# The date the extract was taken; reports judge expiry "as of" this day.
EXTRACT_DATE = dt.date(2025, 7, 1)


def _d(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def _named_requests(t: Mapping[str, DataFrame], require_employee: bool = False) -> DataFrame:
    """Requests whose course and person exist, with names and catalog course fields.

    The person (and optionally employee) tables join on the employee key, so
    Spark shuffles the requests once by employee and reuses that partitioning.
    """
    req = views.requests(t, cluster_by="business_employee_id")
    course = views.courses(t).select(
        "code", F.col("course_code").alias("catalog_code"), "course_name", "is_mandatory", "validity_months"
    )
    person = t["person"].select(
        F.col("business_entity_id").alias("business_employee_id"), "first_name", "last_name"
    )
    out = req.join(course, "code").join(person, "business_employee_id")
    if require_employee:
        emp = t["employee"].select(F.col("business_entity_id").alias("business_employee_id"), "job_title")
        out = out.join(emp, "business_employee_id")
    return out


def _with_department(df: DataFrame, t: Mapping[str, DataFrame]) -> DataFrame:
    dept = views.departments(t).select("department_id", F.col("name").alias("department_name"))
    return df.join(dept, "department_id", "left")


# ---------------------------------------------------------------- score classes

def score_class_labels(t: Mapping[str, DataFrame]) -> DataFrame:
    """Label every request's score: Pass, Conditional, Fail or Not Graded."""
    return views.requests(t, "score").select("training_request_id", "score", c.score_class("score").alias("score_class"))


# ---------------------------------------------------------------- request lists

def _history_rows(df: DataFrame, t: Mapping[str, DataFrame]) -> DataFrame:
    df = _with_department(df, t)
    return df.select(
        "training_request_id", "business_employee_id", "first_name", "last_name",
        F.col("catalog_code").alias("course_code"), "course_name", "enrollment_date", "exam_date", "score",
        c.score_class("score").alias("score_class"), "certification_expiry_date", "request_status",
        "department_id", "department_name",
    )


def employee_training_history(
    t: Mapping[str, DataFrame], employee_ids: DataFrame | Iterable[int] | None = None, employee: int | None = None
) -> DataFrame:
    """All requests of the given employees, or of one ``employee`` (every employee when both are ``None``).

    A request is listed when its course, its employee (current or former) and
    the employee's person row exist.  ``employee_ids`` may be a DataFrame with a
    ``business_employee_id`` column, so the function serves a whole table of
    lookups in one job.
    """
    df = _named_requests(t, require_employee=True)
    if employee is not None:
        df = df.filter(F.col("business_employee_id") == employee)
    if employee_ids is not None:
        if isinstance(employee_ids, DataFrame):
            ids = employee_ids.select("business_employee_id")
            df = df.join(ids, "business_employee_id", "left_semi")
        else:
            df = df.filter(F.col("business_employee_id").isin(list(employee_ids)))
    return _history_rows(df, t)


def search_training_requests(
    t: Mapping[str, DataFrame],
    status: str | None = None,
    course: str | None = None,
    employee: int | None = None,
) -> DataFrame:
    """Requests matching the given filters, newest enrollment first.

    Only the filters that are given are added to the plan; a status other than
    the four request statuses is an error.
    """
    df = _named_requests(t)
    if status is not None:
        wanted = next((s for s in c.REQUEST_STATUSES if s.lower() == status.strip().lower()), None)
        if wanted is None:
            raise ValueError(f"invalid request status: {status!r}")
        df = df.filter(F.col("status") == wanted)
    if course is not None:
        df = df.filter(F.col("code") == course.strip().upper())
    if employee is not None:
        df = df.filter(F.col("business_employee_id") == F.lit(employee))
    return _history_rows(df, t).orderBy(F.col("enrollment_date").desc(), F.col("training_request_id").desc())


def training_summary(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """One row per request with employee, course and department details and certificate health.

    Health looks only at the expiry date: N/A without one, Expired before
    ``as_of``, Expiring Soon up to 30 days after it, Valid later.
    """
    df = _with_department(_named_requests(t, require_employee=True), t)
    expiry = F.col("certification_expiry_date")
    health = (
        F.when(expiry.isNull(), "N/A")
        .when(expiry < _d(as_of), "Expired")
        .when(expiry <= F.date_add(_d(as_of), 30), "Expiring Soon")
        .otherwise("Valid")
    )
    return df.select(
        "training_request_id", "business_employee_id", "first_name", "last_name", "job_title", "department_id",
        "department_name", F.col("catalog_code").alias("course_code"), "course_name", "is_mandatory",
        "validity_months", "enrollment_date", "exam_date", "score", c.score_class("score").alias("score_class"),
        "certification_expiry_date", "request_status", "created_date", health.alias("certification_health"),
    )


def pending_certifications(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Requests that need an exam or a renewal, with the action needed."""
    df = _named_requests(t)
    status, expiry = F.col("status"), F.col("certification_expiry_date")
    soon = expiry.isNotNull() & (expiry <= F.date_add(_d(as_of), 30))
    df = df.filter(status.isin(c.PENDING, c.EXPIRED) | ((status == c.COMPLETED) & soon))
    action = (
        F.when(status == c.PENDING, "Awaiting Exam")
        .when(status == c.EXPIRED, "Renewal Required")
        .when(soon, "Expiring Within 30 Days")
        .otherwise("Review Needed")
    )
    df = _with_department(df, t)
    return df.select(
        "training_request_id", "business_employee_id", "first_name", "last_name",
        F.col("catalog_code").alias("course_code"), "course_name", "enrollment_date", "exam_date",
        "certification_expiry_date", "request_status", "department_id", "department_name",
        action.alias("action_needed"),
    )


def compliance_report(
    t: Mapping[str, DataFrame],
    as_of: dt.date = EXTRACT_DATE,
    department_name: str | None = None,
    course: str | None = None,
    from_date: dt.date | None = None,
    to_date: dt.date | None = None,
) -> DataFrame:
    """A compliance flag for every request, with optional filters.

    Compliant means Completed with expiry on or after ``as_of``; Pending is In
    Progress; Expired and Failed are Non-Compliant; anything else needs Review.
    Date bounds are inclusive on the enrollment date.
    """
    if from_date is not None and to_date is not None and from_date > to_date:
        raise ValueError("from_date is after to_date")
    df = _with_department(_named_requests(t), t)
    if department_name is not None:
        df = df.filter(F.lower(F.rtrim("department_name")) == department_name.rstrip().lower())
    if course is not None:
        df = df.filter(F.col("code") == course.strip().upper())
    if from_date is not None:
        df = df.filter(F.col("enrollment_date") >= _d(from_date))
    if to_date is not None:
        df = df.filter(F.col("enrollment_date") <= _d(to_date))
    status, expiry = F.col("status"), F.col("certification_expiry_date")
    flag = (
        F.when((status == c.COMPLETED) & (expiry >= _d(as_of)), "Compliant")
        .when(status == c.PENDING, "In Progress")
        .when(status.isin(c.EXPIRED, c.FAILED), "Non-Compliant")
        .otherwise("Review")
    )
    return df.select(
        "department_id", "department_name", F.col("catalog_code").alias("course_code"), "course_name",
        "training_request_id", "business_employee_id", "first_name", "last_name", "enrollment_date",
        "exam_date", "score", "certification_expiry_date", "request_status", flag.alias("compliance_flag"),
    ).orderBy("department_name", "course_code", "last_name", "first_name")


# ---------------------------------------------------------------- department statistics

def department_training_stats(
    t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE, department_id: int | None = None
) -> DataFrame:
    """Per department: requests by status, truncated mean score and valid certificates.

    Requests count under the department stored on them.  The counts are
    aggregated per department id before the join, so only one small row per
    department crosses the shuffle; departments without requests show zeros
    and a null mean.
    """
    req = views.requests(t, "department_id", "score", "certification_expiry_date").filter(
        F.col("department_id").isNotNull()
    )
    if department_id is not None:
        req = req.filter(F.col("department_id") == F.lit(department_id))
    status = F.col("status")
    agg = req.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("total_enrollments"),
        F.count_if(status == c.PENDING).alias("pending_count"),
        F.count_if(status == c.COMPLETED).alias("completed_count"),
        F.count_if(status == c.FAILED).alias("failed_count"),
        F.count_if(status == c.EXPIRED).alias("expired_count"),
        F.sum("score").alias("_score_sum"),
        F.count("score").alias("_scored"),
        F.count_if((status == c.COMPLETED) & (F.col("certification_expiry_date") >= _d(as_of))).alias(
            "currently_valid_certs"
        ),
    )
    # Mean truncated (not rounded) to six decimals, in exact decimal arithmetic.
    micro = F.expr("(_score_sum * 1000000) div nullif(_scored, 0)")
    mean = (micro.cast("decimal(38,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast("decimal(38,6)")
    dept = views.departments(t)
    if department_id is not None:
        dept = dept.filter(F.col("department_id") == F.lit(department_id))
    out = dept.join(agg.withColumn("average_score", mean), "department_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "department_id",
        F.col("name").alias("department_name"),
        *[F.coalesce(F.col(n), zero).alias(n) for n in
          ("total_enrollments", "pending_count", "completed_count", "failed_count", "expired_count")],
        "average_score",
        F.coalesce(F.col("currently_valid_certs"), zero).alias("currently_valid_certs"),
    ).orderBy("department_name", "department_id")


# ---------------------------------------------------------------- people and departments

def current_department(t: Mapping[str, DataFrame]) -> DataFrame:
    """Each employee's open history row with the latest start, ties to the smallest department.

    Written as an aggregate (max of a (start_date, -department_id) struct)
    rather than a window, so partial aggregation keeps the work balanced even
    for an employee with very many rows.
    """
    opened = t["employee_department_history"].filter(F.col("end_date").isNull())
    best = opened.groupBy("business_entity_id").agg(
        F.max(F.struct(F.col("start_date"), (-F.col("department_id")).alias("neg_department"))).alias("b")
    )
    return best.select(
        "business_entity_id",
        (-F.col("b.neg_department")).alias("department_id"),
        F.col("b.start_date").alias("start_date"),
    )


def eligible_employees(t: Mapping[str, DataFrame], course: str = "SAF-101") -> DataFrame:
    """Current employees without an active (Pending or Completed) request for ``course``."""
    active = (
        views.requests(t, "business_employee_id")
        .filter((F.col("code") == course.strip().upper()) & F.col("status").isin(*c.ACTIVE_STATUSES))
        .select(F.col("business_employee_id").alias("business_entity_id"))
    )
    return views.current_employees(t).select("business_entity_id").join(active, "business_entity_id", "left_anti")


def latest_notifications(t: Mapping[str, DataFrame], n: int = 3) -> DataFrame:
    """The ``n`` newest notifications (highest ids) of every employee.

    ``row_number() <= n`` lets Spark apply a per-partition group limit before
    the shuffle, so at most ``n`` rows per employee and map task move.
    """
    ranked = latest_entries(views.notifications(t), "notification_id", n, per="business_employee_id")
    return ranked.select(
        "business_employee_id", "rank", "notification_id", "notification_type", "message_text", "sent_date"
    )


def _trim_ws(col: str) -> Column:
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def employee_directory(t: Mapping[str, DataFrame]) -> DataFrame:
    """Current employees with trimmed names, job title and current department."""
    emp = views.current_employees(t).select("business_entity_id", "job_title")
    person = t["person"].select("business_entity_id", "first_name", "last_name")
    cur = current_department(t).select("business_entity_id", "department_id")
    dept = views.departments(t).select("department_id", F.col("name").alias("department_name"))
    out = emp.join(person, "business_entity_id", "left").join(cur, "business_entity_id", "left")
    out = out.join(dept, "department_id", "left")
    return out.select(
        "business_entity_id",
        _trim_ws("first_name").alias("first_name"),
        _trim_ws("last_name").alias("last_name"),
        _trim_ws("job_title").alias("job_title"),
        "department_id",
        "department_name",
    )


def department_headcount(t: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct current employees with an open history row, per department (all departments)."""
    staff = views.current_staff(t)
    counts = staff.groupBy("department_id").agg(F.countDistinct("business_entity_id").alias("headcount"))
    return (
        views.departments(t)
        .join(counts, "department_id", "left")
        .select("department_id", "name", F.coalesce("headcount", F.lit(0).cast("bigint")).alias("headcount"))
    )


# ---------------------------------------------------------------- jobs over one extract

def score_class_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return score_class_labels(Tables(spark, root))


def employee_training_history_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_training_history(Tables(spark, root))


def search_training_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return search_training_requests(Tables(spark, root), status="Pending")


def training_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return training_summary(Tables(spark, root))


def pending_certifications_job(spark: SparkSession, root: str) -> DataFrame:
    return pending_certifications(Tables(spark, root))


def compliance_report_job(spark: SparkSession, root: str) -> DataFrame:
    return compliance_report(Tables(spark, root))


def department_training_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return department_training_stats(Tables(spark, root))


def current_department_job(spark: SparkSession, root: str) -> DataFrame:
    return current_department(Tables(spark, root))


def eligible_employees_job(spark: SparkSession, root: str) -> DataFrame:
    return eligible_employees(Tables(spark, root), "SAF-101")


def latest_notifications_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_notifications(Tables(spark, root))


def employee_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return employee_directory(Tables(spark, root))


def department_headcount_job(spark: SparkSession, root: str) -> DataFrame:
    return department_headcount(Tables(spark, root))

"""Training analytics: outcomes, attempts, certificate coverage, trends and digests.

Aggregations run on the request table with map-side combining; per-group
orderings (attempt numbers, coverage spans) use the range-bucketed operators
so the mandatory safety course, which holds about a tenth of all requests,
does not land in one task.  Exact percentiles are computed from per-course
histograms of whole days, which stay small however many requests there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.operators.ordered import islands_of_small_groups
from certloom.plans.reports import EXTRACT_DATE, _d
from certloom.session import new_run_dir
from certloom.sources import views
from certloom.sources.tables import Tables, write_snapshot

PASS_MARK = 70
CONDITIONAL_MARK = 50


def _dec(v: int) -> Column:
    return F.lit(v).cast("decimal(5,2)")


def course_outcome_summary(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per catalog course: requests, learners, graded, pass/conditional/fail counts and mean score."""
    s = F.col("score")
    agg = views.requests(t, "business_employee_id", "score").groupBy("code").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("business_employee_id").alias("learners"),
        F.count("score").alias("graded"),
        F.count_if(s >= _dec(PASS_MARK)).alias("pass_count"),
        F.count_if((s >= _dec(CONDITIONAL_MARK)) & (s < _dec(PASS_MARK))).alias("conditional_count"),
        F.count_if(s < _dec(CONDITIONAL_MARK)).alias("fail_count"),
        # Exact cents sum and one division: the same double whatever the summation order.
        (F.sum((s * 100).cast("long")).cast("double") / (F.count(s) * 100)).alias("mean_score"),
    )
    zero = F.lit(0).cast("bigint")
    counts = ("requests", "learners", "graded", "pass_count", "conditional_count", "fail_count")
    return views.courses(t).join(agg, "code", "left").select(
        "course_code", *[F.coalesce(F.col(n), zero).alias(n) for n in counts], "mean_score"
    )


def monthly_enrollment_trend(t: Mapping[str, DataFrame]) -> DataFrame:
    """Enrollments, learners, graded exams and passes per month of enrollment."""
    s = F.col("score")
    req = views.requests(t, "business_employee_id", "enrollment_date", "score")
    return req.groupBy(F.trunc("enrollment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.countDistinct("business_employee_id").alias("learners"),
        F.count("score").alias("graded"),
        F.count_if(s >= _dec(PASS_MARK)).alias("passed"),
    )


def expiry_forecast(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE, months: int = 12) -> DataFrame:
    """Completed certificates expiring in each of the next ``months`` months, per course."""
    last = F.date_sub(F.add_months(_d(as_of), months), 1)
    exp = F.col("certification_expiry_date")
    req = views.requests(t, "business_employee_id", "certification_expiry_date").filter(
        (F.col("status") == c.COMPLETED) & (exp >= _d(as_of)) & (exp <= last)
    )
    return req.groupBy(F.trunc(exp, "month").alias("month"), F.col("code").alias("course_code")).agg(
        F.count(F.lit(1)).alias("expiring_count"), F.countDistinct("business_employee_id").alias("learners")
    )


def clean_training_requests(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per request id with canonical course code and status, and a status validity flag."""
    req = views.requests(t)
    return req.select(
        "training_request_id", "business_employee_id", F.col("code").alias("course_code"), "enrollment_date",
        "exam_date", "score", "certification_expiry_date", F.col("status").alias("request_status"),
        F.col("status").isin(*c.REQUEST_STATUSES).alias("status_valid"), "department_id", "created_date",
    )


def repeat_failures(t: Mapping[str, DataFrame]) -> DataFrame:
    """Employee and course pairs with two or more Failed requests."""
    st = F.col("status")
    pairs = views.requests(t, "business_employee_id", "enrollment_date").groupBy(
        "business_employee_id", F.col("code").alias("course_code")
    ).agg(
        F.count_if(st == c.FAILED).alias("failed_count"),
        F.min(F.when(st == c.FAILED, F.col("enrollment_date"))).alias("first_failed_enrollment"),
        F.max(F.when(st == c.FAILED, F.col("enrollment_date"))).alias("last_failed_enrollment"),
        F.bool_or(st.isin(*c.ACTIVE_STATUSES)).alias("has_active"),
    )
    return pairs.filter(F.col("failed_count") >= 2)


def attempt_history(t: Mapping[str, DataFrame]) -> DataFrame:
    """Number every request as an attempt within its (employee, course), by enrollment date then id."""
    req = views.requests(t, "business_employee_id", "enrollment_date").select(
        "training_request_id", "business_employee_id", "code", "enrollment_date"
    )
    pair = Window.partitionBy("business_employee_id", "code")
    return req.select(
        "training_request_id", "business_employee_id", F.col("code").alias("course_code"),
        F.row_number().over(pair.orderBy("enrollment_date", "training_request_id")).alias("attempt_number"),
        F.count(F.lit(1)).over(pair).cast("int").alias("attempts_total"),
    )


def first_attempt_pass_rate(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per catalog course: learners, first attempts graded and passed, and the pass rate.

    The first attempt of a pair is a min-aggregate over (enrollment date, id),
    combined map-side, so no pair's rows need to meet in one task.
    """
    codes = views.courses(t).select("code", "course_code")
    req = views.requests(t, "business_employee_id", "enrollment_date", "score").join(
        codes.select("code"), "code", "left_semi"
    )
    first = req.groupBy("business_employee_id", "code").agg(
        F.min(F.struct("enrollment_date", "training_request_id", "score")).alias("f")
    )
    per_course = first.groupBy("code").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count("f.score").alias("first_graded"),
        F.count_if(F.col("f.score") >= _dec(PASS_MARK)).alias("passed_first"),
    )
    return per_course.join(codes, "code").select(
        "course_code", "pairs", "first_graded", "passed_first",
        F.when(F.col("first_graded") > 0, F.col("passed_first") / F.col("first_graded")).alias("pass_rate"),
    )


def _histogram_percentile(hist: DataFrame, group: list[str], value: str, count: str, p: float) -> DataFrame:
    """Smallest ``value`` whose cumulative count reaches ``ceil(p * total)``, per group."""
    w_all = Window.partitionBy(*group)
    w_cum = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("_total", F.sum(count).over(w_all)).withColumn("_cum", F.sum(count).over(w_cum))
    need = F.ceil(F.col("_total") * F.lit(p))
    return h.filter(F.col("_cum") >= need).groupBy(*group).agg(F.min(value).alias(value))


def time_to_exam_percentiles(t: Mapping[str, DataFrame]) -> DataFrame:
    """Exact median and 90th percentile of days from enrollment to exam, per course.

    Days are whole numbers, so a (course, days) histogram holds every value
    once with its multiplicity; the percentiles are read from its cumulative
    counts.  The histogram is bounded by courses x distinct day counts, not by
    the number of requests.
    """
    req = views.requests(t, "enrollment_date", "exam_date").filter(
        F.col("exam_date").isNotNull() & (F.col("exam_date") >= F.col("enrollment_date"))
    )
    hist = req.groupBy("code", F.datediff("exam_date", "enrollment_date").alias("days")).agg(
        F.count(F.lit(1)).alias("n")
    )
    exams = hist.groupBy("code").agg(F.sum("n").alias("exams"))
    p50 = _histogram_percentile(hist, ["code"], "days", "n", 0.5).withColumnRenamed("days", "p50_days")
    p90 = _histogram_percentile(hist, ["code"], "days", "n", 0.9).withColumnRenamed("days", "p90_days")
    return exams.join(p50, "code").join(p90, "code").select(
        F.col("code").alias("course_code"), F.col("exams").cast("bigint").alias("exams"),
        F.col("p50_days").cast("int").alias("p50_days"), F.col("p90_days").cast("int").alias("p90_days"),
    )


def _certificates(t: Mapping[str, DataFrame]) -> DataFrame:
    exam, exp = F.col("exam_date"), F.col("certification_expiry_date")
    return views.requests(
        t, "business_employee_id", "exam_date", "certification_expiry_date", "department_id"
    ).filter(F.col("status").isin(c.COMPLETED, c.EXPIRED) & exam.isNotNull() & exp.isNotNull() & (exp >= exam))


def certification_coverage_spans(t: Mapping[str, DataFrame]) -> DataFrame:
    """Continuous spans in which an employee held a course's certificate, merged across renewals.

    Certificates that overlap or touch (next start at most a day after the
    previous end) merge.
    """
    certs = _certificates(t).select(
        "business_employee_id", F.col("code").alias("course_code"), F.col("exam_date").alias("s"),
        F.col("certification_expiry_date").alias("e"),
    )
    runs = islands_of_small_groups(certs, ["business_employee_id", "course_code"], "s", "e", lambda m: F.date_add(m, 1))
    return runs.groupBy("business_employee_id", "course_code", "island").agg(
        F.min("s").alias("span_start"), F.max("e").alias("span_end"), F.count(F.lit(1)).alias("certificates")
    ).drop("island")


def _month_ends_between(start: Column, end: Column) -> Column:
    """Array of month-end dates d with start <= d <= end (empty when end < start)."""
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    return F.filter(
        F.transform(F.when(end >= start, months).otherwise(F.array().cast("array<date>")), lambda m: F.last_day(m)),
        lambda d: (d >= start) & (d <= end),
    )


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _totals_by_month(spans: DataFrame, value: str) -> DataFrame:
    """Rows (department_id, month, value): how many ``spans`` (department_id, first, last) cover each month.

    A span adds one in its first month and takes one off after its last, so only
    these differences are summed up in order, a few rows per department and month.
    """
    steps = spans.select("department_id", F.inline(F.array(
        F.struct(F.col("first").alias("month"), F.lit(1).alias("step")), F.struct((F.col("last") + 1).alias("month"), F.lit(-1).alias("step")),
    )))
    changes = steps.groupBy("department_id", "month").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy("department_id").orderBy("month")
    levels = changes.select(
        "department_id", F.sum("step").over(in_order).alias(value), F.col("month").alias("first"),
        (F.lead("month").over(in_order) - 1).alias("last"),
    )
    # A level holds until the next change.
    return levels.filter(F.col(value) > 0).select("department_id", F.explode(F.sequence("first", "last")).alias("month"), value)


def valid_certificates_at_month_end(
    t: Mapping[str, DataFrame], first_month: dt.date = dt.date(2019, 1, 1), last_month: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """Certificates valid on each month end, per stored department.

    Certificates are counted by their first and last month end.  For the learners,
    an employee's overlapping certificates in a department are merged first.
    """
    exam, expiry = F.col("exam_date"), F.col("certification_expiry_date")
    ended = _month_number(expiry) - (expiry < F.last_day(expiry)).cast("int")
    spans = _certificates(t).filter(F.col("department_id").isNotNull()).select(
        "department_id", "business_employee_id", F.greatest(_month_number(exam), _month_number(_d(first_month))).alias("first"),
        F.least(ended, _month_number(_d(last_month))).alias("last"),
    ).filter("first <= last")
    merged = islands_of_small_groups(spans, ["department_id", "business_employee_id"], "first", "last", lambda m: m)
    learners = merged.groupBy("department_id", "business_employee_id", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    counts = _totals_by_month(spans, "valid_count").join(_totals_by_month(learners, "learners"), ["department_id", "month"])
    month_end = F.last_day(F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1)))
    return counts.select(month_end.alias("month_end"), "department_id", "valid_count", "learners")


def stale_pending_enrollments(
    t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE, threshold_days: int = 180
) -> DataFrame:
    """Pending requests without an exam that have waited at least ``threshold_days``."""
    req = views.requests(t, "business_employee_id", "enrollment_date", "exam_date").filter(
        (F.col("status") == c.PENDING) & F.col("exam_date").isNull()
        & (F.col("enrollment_date") <= F.date_sub(_d(as_of), threshold_days))
    )
    return req.select(
        "training_request_id", "business_employee_id", F.col("code").alias("course_code"), "enrollment_date",
        F.datediff(_d(as_of), F.col("enrollment_date")).alias("days_pending"),
    )


def queue_backlog_aging(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Queue items per status and age-since-expiry bucket, with the oldest expiry."""
    age = F.datediff(_d(as_of), F.col("expiry_date"))
    bucket = (
        F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 365, "91-365").otherwise("over 365")
    )
    return views.queue(t).groupBy(F.col("status").alias("queue_status"), bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("items"), F.min("expiry_date").alias("oldest_expiry")
    )


def notification_digest_dedup(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row per employee, type and exact message: times sent, first/last sent, last id."""
    return views.notifications(t).groupBy(
        "business_employee_id", F.col("type").alias("notification_type"), "message_text"
    ).agg(
        F.count(F.lit(1)).alias("times_sent"),
        F.min("sent_date").alias("first_sent"),
        F.max("sent_date").alias("last_sent"),
        F.max("notification_id").alias("last_notification_id"),
    )


def notification_volume_daily(t: Mapping[str, DataFrame]) -> DataFrame:
    """Notifications and distinct employees per sent day and type."""
    return views.notifications(t, "sent_date", "business_employee_id").groupBy(
        F.to_date("sent_date").alias("sent_day"), F.col("type").alias("notification_type")
    ).agg(F.count(F.lit(1)).alias("notifications"), F.countDistinct("business_employee_id").alias("employees"))


def training_status_rollup(t: Mapping[str, DataFrame]) -> DataFrame:
    """Request counts by status per (department, course), per department and overall.

    One ``rollup`` pass; ``grouping_id`` tells a level's subtotal apart from a
    group whose department is null.
    """
    st = F.col("status")
    r = views.requests(t, "department_id").rollup("department_id", "code").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(st == c.PENDING).alias("pending"),
        F.count_if(st == c.COMPLETED).alias("completed"),
        F.count_if(st == c.FAILED).alias("failed"),
        F.count_if(st == c.EXPIRED).alias("expired"),
    )
    level = F.when(F.col("_gid") == 0, "department_course").when(F.col("_gid") == 1, "department").otherwise("total")
    return r.select(
        level.alias("level"), "department_id", F.col("code").alias("course_code"), "requests", "pending",
        "completed", "failed", "expired",
    )


def expiring_soon_digest(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE, days: int = 30) -> DataFrame:
    """Per employee: sorted courses whose Completed certificate expires within ``days`` days."""
    exp = F.col("certification_expiry_date")
    req = views.requests(t, "business_employee_id", "certification_expiry_date").filter(
        (F.col("status") == c.COMPLETED) & (exp >= _d(as_of)) & (exp <= F.date_add(_d(as_of), days))
    )
    return req.groupBy("business_employee_id").agg(
        F.array_sort(F.collect_set("code")).alias("course_codes"), F.min(exp).alias("earliest_expiry")
    )


def approx_distinct_learners(t: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct employees per course code (HyperLogLog++); copies cannot change it."""
    req = t["training_requests"].select(c.code_key("course_code").alias("course_code"), "business_employee_id")
    return req.groupBy("course_code").agg(
        F.approx_count_distinct("business_employee_id", rsd).alias("learners_estimate")
    )


def approx_score_quantiles(t: Mapping[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Exact graded counts and approximate median / 90th percentile score per course."""
    req = views.requests(t, "score").filter(F.col("score").isNotNull())
    return req.groupBy(F.col("code").alias("course_code")).agg(
        F.count(F.lit(1)).alias("graded"),
        F.percentile_approx("score", 0.5, accuracy).cast("decimal(5,2)").alias("p50_score"),
        F.percentile_approx("score", 0.9, accuracy).cast("decimal(5,2)").alias("p90_score"),
    )


def compliance_history_backfill(
    t: Mapping[str, DataFrame], first_month: dt.date = dt.date(2024, 7, 1), last_month: dt.date = dt.date(2025, 6, 1)
) -> DataFrame:
    """Department compliance on every month end between two months, from history and certificates.

    Both history rows and certificates are expanded into the month ends they
    cover (at most the months of the window per row); the
    pairs meet in one equi-join on (month end, employee, course).
    """
    lo, hi = F.last_day(_d(first_month)), F.last_day(_d(last_month))
    far = F.lit(dt.date(9999, 12, 31))
    hist = t["employee_department_history"]
    staff = hist.select(
        "department_id", "business_entity_id",
        F.explode(_month_ends_between(F.greatest(F.col("start_date"), F.trunc(lo, "month")),
                                      F.least(F.coalesce(F.col("end_date"), far), hi))).alias("month_end"),
    ).distinct()
    need = views.requirements(t).select("department_id", "code").distinct()
    pairs = staff.join(need, "department_id").select(
        "month_end", "department_id", F.col("business_entity_id").alias("business_employee_id"), "code"
    )
    certs = views.requests(t, "business_employee_id", "exam_date", "certification_expiry_date").filter(
        F.col("status").isin(c.COMPLETED, c.EXPIRED) & F.col("exam_date").isNotNull()
        & F.col("certification_expiry_date").isNotNull()
    )
    held = certs.select(
        "business_employee_id", "code",
        F.explode(_month_ends_between(F.greatest(F.col("exam_date"), F.trunc(lo, "month")),
                                      F.least(F.col("certification_expiry_date"), hi))).alias("month_end"),
    ).distinct().withColumn("ok", F.lit(True))
    judged = pairs.join(held, ["month_end", "business_employee_id", "code"], "left")
    return judged.groupBy("month_end", "department_id").agg(
        F.count(F.lit(1)).alias("required_pairs"), F.count_if(F.col("ok").isNotNull()).alias("compliant_pairs")
    )


def renewal_horizon_by_department(t: Mapping[str, DataFrame], as_of: dt.date = EXTRACT_DATE) -> DataFrame:
    """Per stored department: Completed certificates already lapsed and due in 0-30, 31-60, 61-90 days.

    A renewal planning view for managers: one aggregate pass over the
    requests, combined map-side, then a join to the department names.
    """
    days = F.datediff(F.col("certification_expiry_date"), _d(as_of))
    req = views.requests(t, "department_id", "business_employee_id", "certification_expiry_date").filter(
        (F.col("status") == c.COMPLETED) & F.col("certification_expiry_date").isNotNull()
        & F.col("department_id").isNotNull()
    )
    agg = req.groupBy("department_id").agg(
        F.count_if(days < 0).alias("lapsed"),
        F.count_if((days >= 0) & (days <= 30)).alias("due_0_30"),
        F.count_if((days >= 31) & (days <= 60)).alias("due_31_60"),
        F.count_if((days >= 61) & (days <= 90)).alias("due_61_90"),
        F.countDistinct(F.when((days >= 0) & (days <= 90), F.col("business_employee_id"))).alias(
            "employees_due_90"
        ),
    )
    dept = views.departments(t).select("department_id", F.col("name").alias("department_name"))
    return agg.join(dept, "department_id").select(
        "department_id", "department_name", "lapsed", "due_0_30", "due_31_60", "due_61_90", "employees_due_90"
    )


# ---------------------------------------------------------------- jobs over one extract

def course_outcome_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return course_outcome_summary(Tables(spark, root))


def monthly_enrollment_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_enrollment_trend(Tables(spark, root))


def expiry_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return expiry_forecast(Tables(spark, root))


def clean_training_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the cleaned request table below the checkpoint root and return it read back."""
    cleaned = clean_training_requests(Tables(spark, root))
    return write_snapshot(cleaned, f"{new_run_dir(spark, 'clean_training_requests')}/training_requests")


def repeat_failures_job(spark: SparkSession, root: str) -> DataFrame:
    return repeat_failures(Tables(spark, root))


def attempt_history_job(spark: SparkSession, root: str) -> DataFrame:
    return attempt_history(Tables(spark, root))


def first_attempt_pass_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return first_attempt_pass_rate(Tables(spark, root))


def time_to_exam_percentiles_job(spark: SparkSession, root: str) -> DataFrame:
    return time_to_exam_percentiles(Tables(spark, root))


def certification_coverage_spans_job(spark: SparkSession, root: str) -> DataFrame:
    return certification_coverage_spans(Tables(spark, root))


def valid_certificates_at_month_end_job(spark: SparkSession, root: str) -> DataFrame:
    return valid_certificates_at_month_end(Tables(spark, root))


def stale_pending_enrollments_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_pending_enrollments(Tables(spark, root))


def queue_backlog_aging_job(spark: SparkSession, root: str) -> DataFrame:
    return queue_backlog_aging(Tables(spark, root))


def notification_digest_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return notification_digest_dedup(Tables(spark, root))


def notification_volume_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return notification_volume_daily(Tables(spark, root))


def training_status_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return training_status_rollup(Tables(spark, root))


def expiring_soon_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return expiring_soon_digest(Tables(spark, root))


def approx_distinct_learners_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_learners(Tables(spark, root))


def approx_score_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_score_quantiles(Tables(spark, root))


def renewal_horizon_by_department_job(spark: SparkSession, root: str) -> DataFrame:
    return renewal_horizon_by_department(Tables(spark, root))


def compliance_history_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    return compliance_history_backfill(Tables(spark, root))

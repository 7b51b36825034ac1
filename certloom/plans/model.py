"""Pass-probability model: learn from earlier exam results, back-test on later ones.

Features of an enrollment only use exams taken before its enrollment date:

* the course's pass rate among all such exams, read from a dense per-course
  daily calendar of cumulative counts (bounded by courses x days, not by
  requests) with an equi-join on (course, day before enrollment);
* the employee's own earlier pass rate and number of earlier exams, from a
  range-bucketed running sum over the employee's exams and enrollments in
  date order, so a very active employee is still split across tasks.

A logistic regression (Spark ML, trained distributed) maps the features to a
probability.  It is trained on exams before the cut-off date and scores the
graded requests from the cut-off on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certloom.operators.ordered import running_sums
from certloom.plans.reports import _d
from certloom.session import reliable_checkpoint
from certloom.sources import views
from certloom.sources.tables import Tables

CUTOFF = dt.date(2025, 1, 1)
PASS_MARK = 70
FEATURES = ["course_rate", "course_exams", "emp_rate", "emp_exams", "has_history"]


def labelled_exams(t: Mapping[str, DataFrame]) -> DataFrame:
    """Requests with a score in 0..100: the exams the model learns from and is tested on."""
    s = F.col("score")
    return views.requests(t, "business_employee_id", "enrollment_date", "exam_date", "score").filter(s.isNotNull() & (s >= 0) & (s <= 100)).select(
        "training_request_id", "business_employee_id", "code", "enrollment_date", "exam_date",
        (s >= F.lit(PASS_MARK).cast("decimal(5,2)")).cast("int").alias("label"),
    )


def _course_rates(exams: DataFrame) -> DataFrame:
    """Per (code, day): exams and passes of the course strictly before that day.

    The calendar covers the exam span only (first exam through the day after
    the last one, or the latest enrollment if earlier); outside it the counts
    are constant, so callers clamp their lookup day into that range.  Its size is
    courses x exam days, whatever the number of requests or stray far-future
    enrollment dates.
    """
    daily = exams.groupBy("code", F.col("exam_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("p")
    )
    span = exams.agg(
        F.min("exam_date").alias("first"), F.max("exam_date").alias("last"),
        F.max("enrollment_date").alias("latest_lookup"),
    ).first()
    codes = exams.select("code").distinct()
    if span["first"] is None:
        return codes.select("code", F.lit(None).cast("date").alias("day"), F.lit(0).alias("course_exams"),
                            F.lit(0).alias("course_passes")), None, None
    first = span["first"]
    last = max(first, min(span["last"] + dt.timedelta(days=1), span["latest_lookup"]))
    calendar = codes.select(
        "code", F.explode(F.sequence(_d(first), _d(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )
    cum = calendar.join(daily, ["code", "day"], "left").fillna(0, ["n", "p"])
    w = Window.partitionBy("code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cum = cum.select(
        "code", "day",
        F.coalesce(F.sum("n").over(w), F.lit(0)).alias("course_exams"),
        F.coalesce(F.sum("p").over(w), F.lit(0)).alias("course_passes"),
    )
    return cum, first, last


def exam_features(t: Mapping[str, DataFrame]) -> DataFrame:
    """Feature rows (and labels) for every labelled exam, using only earlier exam results."""
    exams = labelled_exams(t)
    course, first, last = _course_rates(exams)
    if first is None:
        feats = exams.withColumn("course_exams", F.lit(0)).withColumn("course_passes", F.lit(0))
    else:
        day = F.least(F.greatest(F.col("enrollment_date"), _d(first)), _d(last))
        feats = exams.withColumn("day", day).join(course, ["code", "day"], "left")
        # An exam can precede its enrollment: a request's own result is never a feature of it.
        own = F.coalesce(F.col("exam_date") < F.col("day"), F.lit(False)).cast("int")
        feats = feats.withColumn("course_exams", F.col("course_exams") - own).withColumn(
            "course_passes", F.col("course_passes") - own * F.col("label")
        ).drop("day")
    # Employee history: exams are events at their exam date, enrollments are
    # queries at their enrollment date; a query sorts before events of the
    # same day, so only strictly earlier exams count.  Results without an exam
    # date have no place in that order and are left out.
    events = exams.filter(F.col("exam_date").isNotNull()).select(
        "business_employee_id", F.col("exam_date").alias("at"), F.lit(1).alias("kind"),
        F.lit(None).cast("bigint").alias("training_request_id"), F.lit(1).alias("n"), F.col("label").alias("p"),
    )
    queries = exams.select(
        "business_employee_id", F.col("enrollment_date").alias("at"), F.lit(0).alias("kind"),
        "training_request_id", F.lit(0).alias("n"), F.lit(0).alias("p"),
    )
    hist = running_sums(
        events.unionByName(queries), ["business_employee_id"], ["at", "kind", "training_request_id"], ["n", "p"]
    ).filter(F.col("kind") == 0).select("training_request_id", F.col("before_n").alias("emp_exams"),
                                        F.col("before_p").alias("emp_passes"))
    own = F.coalesce(F.col("exam_date") < F.col("enrollment_date"), F.lit(False)).cast("int")
    feats = feats.join(hist, "training_request_id", "left").withColumn("emp_exams", F.col("emp_exams") - own)
    feats = feats.withColumn("emp_passes", F.col("emp_passes") - own * F.col("label"))
    prior = F.lit(0.5)
    return feats.select(
        "training_request_id", "exam_date", "label",
        F.when(F.col("course_exams") > 0, F.col("course_passes") / F.col("course_exams")).otherwise(prior)
        .alias("course_rate"),
        F.log1p(F.coalesce(F.col("course_exams"), F.lit(0)).cast("double")).alias("course_exams"),
        F.when(F.col("emp_exams") > 0, F.col("emp_passes") / F.col("emp_exams")).otherwise(prior).alias("emp_rate"),
        F.log1p(F.coalesce(F.col("emp_exams"), F.lit(0)).cast("double")).alias("emp_exams"),
        (F.coalesce(F.col("emp_exams"), F.lit(0)) > 0).cast("double").alias("has_history"),
    )


def exam_pass_model(t: Mapping[str, DataFrame], cutoff: dt.date = CUTOFF) -> DataFrame:
    """Pass probability for every graded request with an exam from ``cutoff`` on."""
    feats = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(exam_features(t))
    feats = reliable_checkpoint(feats)
    train = feats.filter(F.col("exam_date") < _d(cutoff))
    test = feats.filter(F.col("exam_date") >= _d(cutoff))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.001).fit(train)
    scored = model.transform(test)
    return scored.select(
        "training_request_id", vector_to_array("probability")[1].alias("pass_probability")
    )


def exam_pass_model_job(spark: SparkSession, root: str) -> DataFrame:
    return exam_pass_model(Tables(spark, root))

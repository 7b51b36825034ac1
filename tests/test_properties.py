"""Properties of the workflows on a whole extract: reruns, coverage, partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from certloom.operators.ordered import assign_ids
from certloom.plans import analytics, workflows
from certloom.sources import schemas, views
from certloom.sources.tables import Tables

AS_OF = dt.date(2025, 7, 1)


def test_expiry_sweep_second_run_adds_nothing(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    first = workflows.expiry_sweep(t, AS_OF)
    queue = t["expired_certification_queue"].unionByName(first.appends["expired_certification_queue"])
    after = t.with_frames(training_requests=first.snapshots["training_requests"], expired_certification_queue=queue)
    second = workflows.expiry_sweep(after, AS_OF)
    assert second.result.count() == 0
    assert second.appends["error_log"].count() == 0  # no status changes either


def test_notify_expiry_queue_second_run_sends_nothing(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    first = workflows.notify_expiry_queue(t)
    assert first.result.count() > 0
    after = t.with_frames(expired_certification_queue=first.snapshots["expired_certification_queue"])
    assert workflows.notify_expiry_queue(after).result.count() == 0


def test_requirement_inserts_are_idempotent(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    first = workflows.add_department_requirements(t)
    assert first.result.count() > 0
    after = t.with_frames(department_training_requirement=first.snapshots["department_training_requirement"])
    assert workflows.add_department_requirements(after).result.count() == 0


def test_every_enrollment_call_gets_one_outcome(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    out = workflows.enroll_employees(t)
    calls = views.calls(t, "enroll_employee", "EXECUTE").select("call_id").distinct().count()
    res = out.result
    assert res.count() == calls == res.select("call_id").distinct().count()
    accepted = res.filter(F.col("error_number").isNull()).count()
    assert out.appends["training_requests"].count() == accepted
    assert out.appends["notification_log"].count() == accepted
    assert out.appends["error_log"].count() == calls - accepted
    # New request ids are consecutive after the largest existing one.
    top = t["training_requests"].agg(F.max("training_request_id")).first()[0]
    ids = sorted(r[0] for r in res.filter(F.col("error_number").isNull()).select("training_request_id").collect())
    assert ids == list(range(top + 1, top + 1 + accepted))


def test_accepted_enrollments_keep_active_pairs_unique(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    out = workflows.enroll_employees(t)
    new = out.appends["training_requests"]
    active = views.requests(t, "business_employee_id").filter(F.col("status").isin("Pending", "Completed"))
    clash = new.select("business_employee_id", F.col("course_code").alias("code")).join(
        active.select("business_employee_id", "code"), ["business_employee_id", "code"]
    )
    assert clash.count() == 0
    assert new.groupBy("business_employee_id", "course_code").count().filter("count > 1").count() == 0
    assert new.columns == schemas.TRAINING_REQUESTS.names


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    base = analytics.attempt_history(Tables(spark, root))
    shuffled = Tables(spark, root)
    shuffled = shuffled.with_frames(training_requests=shuffled["training_requests"].repartition(13, "course_code"))
    other = analytics.attempt_history(shuffled)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0
    rows = spark.range(0, 500).withColumn("k", F.col("id") % 7)
    a = {r["id"]: r["n"] for r in assign_ids(rows.repartition(3), ["k", "id"], "n", buckets=4).collect()}
    b = {r["id"]: r["n"] for r in assign_ids(rows.repartition(11), ["k", "id"], "n", buckets=9).collect()}
    assert a == b

"""Generic change operators on small made-up rows."""

import datetime as dt


from certloom.operators import changes

NOW = dt.datetime(2025, 7, 1)


def test_apply_defaults_fills_only_omitted(spark):
    rows = spark.createDataFrame([(1, 7, "SAF-101", None)],
                                 "requirement_id long, department_id long, course_code string, is_required boolean")
    out = changes.apply_defaults(rows, "department_training_requirement", NOW).first()
    assert out["is_required"] is None  # explicit null stays for the checks
    assert out["created_date"] == NOW
    partial = spark.createDataFrame([(1, 7, "SAF-101")], "requirement_id long, department_id long, course_code string")
    assert changes.apply_defaults(partial, "department_training_requirement", NOW).first()["is_required"] is True


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    rows = spark.createDataFrame([(1, "x"), (2, "b"), (2, "c")], "k long, v string")
    fresh, after = changes.insert_if_absent(target, rows, ["k"])
    assert fresh.count() == 1 and after.count() == 2
    again, _ = changes.insert_if_absent(after, rows, ["k"])
    assert again.count() == 0


def test_update_by_key_can_set_null(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "k long, v string, n int")
    ch = spark.createDataFrame([(1, None)], "k long, v string")
    got = {r["k"]: (r["v"], r["n"]) for r in changes.update_by_key(target, ch, ["k"], ["v"]).collect()}
    assert got == {1: (None, 5), 2: ("b", 6)}


def test_delete_restricted_outcomes(spark):
    target = spark.createDataFrame([(1,), (2,), (2,), (3,)], "id long")
    child = spark.createDataFrame([(3,)], "rid long")
    doomed = spark.createDataFrame([(2,), (3,), (9,), (None,)], "id long")
    kept, outcome = changes.delete_restricted(target, doomed, "id", [(child, "rid")])
    assert sorted(r["id"] for r in kept.collect()) == [1, 3]
    assert {r["id"]: r["outcome"] for r in outcome.collect()} == {2: "deleted", 3: "blocked", 9: "not found"}


def test_status_audit_and_queue_transitions(spark):
    before = spark.createDataFrame([(1, "Completed"), (2, "Expired")], "training_request_id long, request_status string")
    after = spark.createDataFrame([(1, "Expired"), (2, "Expired")], "training_request_id long, request_status string")
    msgs = [r["message"] for r in changes.audit_status_changes(before, after, "sweeper").collect()]
    assert msgs == ["TrainingRequestID=1 status changed from [Completed] to [Expired] by sweeper"]
    qb = spark.createDataFrame([(1, "Pending Review"), (2, "notified "), (3, "Resolved")], "queue_id long, queue_status string")
    qa = spark.createDataFrame([(1, "Resolved"), (2, "Resolved"), (3, "Notified")], "queue_id long, queue_status string")
    bad = sorted(r["queue_id"] for r in changes.check_queue_transitions(qb, qa).collect())
    assert bad == [1, 3]


def test_latest_entries(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(1, 8)], "id long, g long")
    assert [r["id"] for r in changes.latest_entries(df, "id", 2).collect()] == [7, 6]
    per = changes.latest_entries(df, "id", 2, per="g").select("g", "id", "rank").collect()
    assert sorted((r["g"], r["rank"], r["id"]) for r in per) == [(0, 1, 6), (0, 2, 4), (1, 1, 7), (1, 2, 5)]


def test_tables_read_folder_layout(spark, data_dir, tmp_path):
    from certloom.sources.tables import Tables

    src = Tables(spark, f"{data_dir}/sf0.001")["department"]
    src.write.parquet(str(tmp_path / "department"))
    assert Tables(spark, str(tmp_path))["department"].count() == src.count()


def test_updates_join_only_rows_that_may_match(spark):
    target = spark.range(-50_000, 50_000).selectExpr("id", "id % 7 AS v").unionByName(spark.sql("SELECT null AS id, 3L AS v"))
    rows = spark.range(0, 50_000, 500).selectExpr("id", "-id AS v")
    may, others = changes.may_match(target, rows, ["id"])
    assert may.count() + others.count() == 100_001
    assert may.count() < 10_000 and others.join(rows, "id").isEmpty()
    updated = changes.update_by_key(target, rows, ["id"], ["v"])
    assert updated.count() == 100_001 and updated.filter("v < -6").count() == 99

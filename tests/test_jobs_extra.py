"""Ingest schema checks, the serial review replay and the pass model."""

import bisect
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from certloom.plans import ingest, model, replay
from certloom.sources.tables import Tables


def test_ingest_rejects_retyped_column(spark, data_dir):
    root = tempfile.mkdtemp(prefix="bad-extract-")
    # A made-up department table whose id arrives as text.
    pq.write_table(pa.table({"department_id": ["1"], "name": ["x"], "group_name": ["g"]}),
                   f"{root}/department.parquet")
    with pytest.raises(ingest.SchemaMismatch):
        ingest.check_schema(spark, root, "department")


def _serial_reference(root):
    """Replay review calls one by one in plain Python over the raw tables."""
    con = duckdb.connect()
    canon = {"re-enroll": "Re-Enroll", "waived": "Waived", "terminated": "Terminated"}
    qcanon = {"pending review": "Pending Review", "notified": "Notified", "resolved": "Resolved"}
    queue = {}
    for qid, rid, emp, code, st in con.execute(
        f"SELECT DISTINCT queue_id, training_request_id, business_employee_id, course_code, queue_status "
        f"FROM '{root}/expired_certification_queue.parquet'"
    ).fetchall():
        queue[qid] = [rid, emp, code.strip().upper(), qcanon.get(st.strip().lower(), st.strip())]
    status, pair = {}, {}
    for rid, emp, code, st in con.execute(
        f"SELECT DISTINCT training_request_id, business_employee_id, course_code, request_status "
        f"FROM '{root}/training_requests.parquet'"
    ).fetchall():
        s = st.strip()
        status[rid] = {"pending": "Pending", "completed": "Completed", "failed": "Failed",
                       "expired": "Expired"}.get(s.lower(), s)
        pair[rid] = (emp, code.strip().upper())
    out = {}
    for cid, qid, dec, by in con.execute(
        f"SELECT DISTINCT call_id, queue_id, review_decision, reviewed_by FROM '{root}/procedure_calls.parquet' "
        f"WHERE object_name = 'process_certification_review' AND action_name = 'EXECUTE' ORDER BY call_id"
    ).fetchall():
        d = canon.get(dec.strip().lower()) if dec is not None else None
        if qid is None or dec is None or by is None:
            out[cid] = 51201
        elif d is None:
            out[cid] = 51202
        elif by.strip() == "":
            out[cid] = 51203
        elif qid not in queue:
            out[cid] = 51204
        elif queue[qid][3] == "Resolved":
            out[cid] = 51205
        elif d == "Waived" and any(
            pair[r] == pair.get(queue[qid][0]) and status[r] in ("Pending", "Completed") and r != queue[qid][0]
            for r in status
        ):
            out[cid] = 2601
        else:
            out[cid] = None
            queue[qid][3] = "Resolved"
            if queue[qid][0] in status:
                status[queue[qid][0]] = {"Re-Enroll": "Expired", "Waived": "Completed", "Terminated": "Failed"}[d]
    return out


def test_serial_replay_matches_one_by_one(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r["call_id"]: r["error_number"] for r in replay.serial_review_replay(Tables(spark, root)).collect()}
    assert got == _serial_reference(root)


def test_reenroll_frees_pair_for_later_waiver(spark):
    # Made-up rows: employee 1 holds an active SAF-101 request (10) and a
    # lapsed one (11) queued as item 100; a Re-Enroll on item 101 (request 10)
    # expires the active request, so the later waiver of item 100 is allowed.
    frames = {
        "procedure_calls": spark.createDataFrame(
            [(1, "process_certification_review", "EXECUTE", 101, "Re-Enroll", "rev"),
             (2, "process_certification_review", "EXECUTE", 100, "waived ", "rev")],
            "call_id long, object_name string, action_name string, queue_id long, review_decision string, "
            "reviewed_by string",
        ),
        "expired_certification_queue": spark.createDataFrame(
            [(100, 11, 1, "saf-101", "Notified"), (101, 10, 1, "SAF-101", "Pending Review")],
            "queue_id long, training_request_id long, business_employee_id long, course_code string, "
            "queue_status string",
        ),
        "training_requests": spark.createDataFrame(
            [(10, 1, "SAF-101", "Completed"), (11, 1, "SAF-101 ", "expired")],
            "training_request_id long, business_employee_id long, course_code string, request_status string",
        ),
    }
    rows = {r["call_id"]: r for r in replay.serial_review_replay(Tables.from_frames(spark, frames)).collect()}
    assert rows[1]["error_number"] is None and rows[1]["new_request_status"] == "Expired"
    assert rows[2]["error_number"] is None and rows[2]["new_request_status"] == "Completed"


def test_pass_model_beats_bar_on_later_exams(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pred = {r[0]: r[1] for r in model.exam_pass_model(Tables(spark, root)).collect()}
    labels = dict(duckdb.connect().execute(
        f"SELECT training_request_id, (score >= 70)::int FROM (SELECT DISTINCT * FROM '{root}/training_requests.parquet') "
        f"WHERE score BETWEEN 0 AND 100 AND exam_date >= DATE '2025-01-01'"
    ).fetchall())
    assert set(pred) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in pred.values())
    neg = sorted(pred[k] for k, y in labels.items() if y == 0)
    pos = [pred[k] for k, y in labels.items() if y == 1]
    auc = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p))
              for p in pos) / (len(pos) * len(neg))
    assert auc >= 0.65, auc


def test_pass_model_ignores_own_outcome(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = Tables(spark, root)
    feats = model.exam_features(t)
    target = feats.filter("exam_date >= DATE'2025-01-01'").orderBy("training_request_id").first()
    from pyspark.sql import functions as F

    flipped = t["training_requests"].withColumn(
        "score", F.when(F.col("training_request_id") == target["training_request_id"],
                        F.lit(100 if target["label"] == 0 else 0).cast("decimal(5,2)")).otherwise(F.col("score"))
    )
    again = model.exam_features(t.with_frames(training_requests=flipped)).filter(
        F.col("training_request_id") == target["training_request_id"]).first()
    for f in model.FEATURES:
        assert again[f] == target[f]

"""Rules on small made-up rows: boundaries, report disagreements, markers, in-batch conflicts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.plans import access, analytics, quality, workflows
from certloom.sources import schemas
from certloom.sources.tables import Tables

D = dt.date
AS_OF = D(2025, 7, 1)


def frame(spark, name, rows):
    """A table with its declared schema from partial dict rows (missing columns are null)."""
    schema = schemas.LANDED[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def tables(spark, **rows):
    base = {
        "department": [{"department_id": 1, "name": "Plant", "group_name": "Ops"}],
        "training_course": [{"course_code": "SAF-101", "course_name": "Safety", "validity_months": 12,
                             "is_mandatory": True, "created_date": dt.datetime(2020, 1, 1)}],
        "department_training_requirement": [{"requirement_id": 1, "department_id": 1, "course_code": "SAF-101",
                                             "is_required": True, "created_date": dt.datetime(2020, 1, 1)}],
        "employee": [{"business_entity_id": 1, "job_title": "Tech", "hire_date": D(2019, 1, 1), "current_flag": True},
                     {"business_entity_id": 2, "job_title": "Tech", "hire_date": D(2019, 1, 1), "current_flag": True},
                     {"business_entity_id": 3, "job_title": "Tech", "hire_date": D(2019, 1, 1), "current_flag": False}],
        "person": [{"business_entity_id": i, "person_type": "EM", "first_name": f"F{i}", "last_name": f"L{i}"}
                   for i in (1, 2, 3)],
        "employee_department_history": [{"business_entity_id": i, "department_id": 1, "start_date": D(2019, 1, 1)}
                                        for i in (1, 2, 3)],
        "training_requests": [],
        "expired_certification_queue": [],
        "notification_log": [],
        "principals": [],
        "procedure_calls": [],
        "role_grants": [],
    }
    base.update(rows)
    return Tables.from_frames(spark, {k: frame(spark, k, v) for k, v in base.items()})


def req(i, emp, status, score=None, expiry=None, exam=None, code="SAF-101", enrolled=D(2024, 1, 1), dept=1):
    return {"training_request_id": i, "business_employee_id": emp, "course_code": code, "enrollment_date": enrolled,
            "exam_date": exam, "score": None if score is None else Decimal(str(score)),
            "certification_expiry_date": expiry, "request_status": status, "department_id": dept,
            "created_date": dt.datetime(2024, 1, 1)}


def test_score_class_boundaries(spark):
    scores = [None, "70.00", "69.99", "50.00", "49.99", "100.50", "-1.00"]
    df = spark.createDataFrame([(s,) for s in scores], "s string").select(F.col("s").cast("decimal(5,2)").alias("s"))
    got = [r[0] for r in df.select(c.score_class("s")).collect()]
    assert got == ["Not Graded", "Pass", "Conditional", "Conditional", "Fail", "Pass", "Fail"]


@pytest.mark.parametrize("login,marker,expected", [
    ("trn\\a_Emp_12", "_Emp_", 12), ("trn\\a_emp_12", "_Emp_", 12), ("trn\\a_Emp_", "_Emp_", None),
    ("trn\\a_Emp_12abc", "_Emp_", None), ("trn\\a_Emp_7.5", "_Emp_", None), ("trn\\desk", "_Emp_", None),
    ("trn\\a_Mgr_1234567890123", "_Mgr_", 1234567890), ("x_Mgr_3_Mgr_4", "_Mgr_", None),
])
def test_login_markers(spark, login, marker, expected):
    got = spark.createDataFrame([(login,)], "login string").select(c.marker_id("login", marker)).first()[0]
    assert got == expected


def test_enrollment_conflicts_settle_in_call_order(spark):
    # Made-up calls: 10 names an unknown department, so 11 takes the pair and
    # 12 repeats it; 13 enrolls a former employee; 14 enrolls in the future.
    calls = [
        {"call_id": c_, "called_at": dt.datetime(2025, 6, 1), "login": "clerk", "object_name": "enroll_employee",
         "action_name": "EXECUTE", "business_employee_id": e, "course_code": code, "department_id": d,
         "enrollment_date": when}
        for c_, e, code, d, when in [(10, 1, "saf-101 ", 99, None), (11, 1, "SAF-101", None, None),
                                     (12, 1, "SAF-101", None, D(2025, 6, 1)), (13, 3, "SAF-101", None, None),
                                     (14, 2, "SAF-101", None, D(2099, 1, 1))]
    ]
    t = tables(spark, procedure_calls=calls, training_requests=[req(5, 2, "Failed", 20)])
    out = {r["call_id"]: r for r in workflows.enroll_employees(t).result.collect()}
    assert [out[i]["error_number"] for i in (10, 11, 12, 13, 14)] == [547, None, 51005, 51002, 51004]
    assert out[11]["training_request_id"] == 6 and out[11]["department_id"] == 1
    assert out[11]["enrollment_date"] == AS_OF


def test_queue_updates_move_one_step_at_a_time(spark):
    queue = [{"queue_id": 1, "training_request_id": 5, "business_employee_id": 1, "course_code": "SAF-101",
              "expiry_date": D(2025, 1, 1), "days_overdue": 10, "queue_status": "Pending Review",
              "queued_date": dt.datetime(2025, 2, 1)}]
    moves = [(1, "resolved"), (2, " notified"), (3, "Notified"), (4, "Pending Review"), (5, "Resolved"),
             (6, "bogus")]
    calls = [{"call_id": i, "called_at": dt.datetime(2025, 6, 1), "login": "x",
              "object_name": "expired_certification_queue", "action_name": "UPDATE", "queue_id": 1,
              "queue_status": st} for i, st in moves]
    calls.append({"call_id": 7, "called_at": dt.datetime(2025, 6, 1), "login": "x",
                  "object_name": "expired_certification_queue", "action_name": "UPDATE", "queue_id": 99,
                  "queue_status": "Notified"})
    t = tables(spark, procedure_calls=calls, expired_certification_queue=queue)
    res = workflows.apply_queue_status_updates(t)
    out = {r["call_id"]: (r["old_status"], r["accepted"], r["error_number"]) for r in res.result.collect()}
    assert out == {
        1: ("Pending Review", False, 50010), 2: ("Pending Review", True, None), 3: ("Notified", True, None),
        4: ("Notified", False, 50010), 5: ("Notified", True, None), 6: ("Resolved", False, 50010),
        7: (None, False, None),
    }
    assert res.snapshots["expired_certification_queue"].first()["queue_status"] == "Resolved"


def test_request_rules_take_first_failure(spark):
    rows = [req(1, 1, "Pending", enrolled=D(2099, 1, 1)), req(2, 1, "Failed", 50, exam=D(2023, 1, 1)),
            req(3, 2, "Completed", 101, exam=D(2024, 2, 1)), req(4, 2, "Pending"), req(5, 2, "pending ")]
    t = tables(spark, training_requests=rows + [rows[3]])
    got = {r["training_request_id"]: r["error_number"] for r in quality.request_rule_violations(t).collect()}
    assert got == {1: 50001, 2: 50002, 3: 50003, 4: 50004, 5: 50004}


def test_session_gap_boundary(spark):
    t0 = dt.datetime(2025, 6, 2, 9, 0)
    gap = dt.timedelta(minutes=30)
    times = [t0, t0 + gap, t0 + 2 * gap + dt.timedelta(microseconds=1)]
    calls = [{"call_id": i, "called_at": ts, "login": "trn\\Desk" if i % 2 else "TRN\\desk",
              "object_name": f"obj{i}", "action_name": "SELECT"} for i, ts in enumerate(times, start=1)]
    calls.append(dict(calls[0]))  # an exact copy counts once
    t = tables(spark, procedure_calls=calls)
    got = sorted((r["session_start"], r["calls"], r["objects"]) for r in access.call_sessions(t).collect())
    assert got == [(t0, 2, 2), (times[2], 1, 1)]


def test_touching_certificates_merge(spark):
    rows = [req(1, 1, "Expired", 80, D(2021, 1, 31), D(2020, 2, 1)),
            req(2, 1, "Completed", 90, D(2022, 1, 31), D(2021, 2, 1)),
            req(3, 1, "completed", 85, D(2023, 6, 30), D(2022, 2, 2)),
            req(4, 1, "Failed", 20, D(2030, 1, 1), D(2021, 5, 1))]
    t = tables(spark, training_requests=rows)
    got = sorted((r["span_start"], r["span_end"], r["certificates"])
                 for r in analytics.certification_coverage_spans(t).collect())
    assert got == [(D(2020, 2, 1), D(2022, 1, 31), 2), (D(2022, 2, 2), D(2023, 6, 30), 1)]

"""Reports, audits and write jobs on a made-up ferry company, with results worked out by hand."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from certloom import catalog
from certloom.plans import access, ingest, model, quality, reports, trails, workflows
from certloom.sources import schemas
from certloom.sources.tables import Tables

D = dt.date
T0 = dt.datetime(2023, 3, 1, 8, 30)
AS_OF = D(2024, 10, 31)
DECK, ENGINE, GALLEY = 41, 42, 43


def frame(spark, name, rows):
    schema = (schemas.LANDED | schemas.LOGS)[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def request(i, employee, course, enrolled, status, exam=None, score=None, expiry=None, department=None):
    return {
        "training_request_id": i, "business_employee_id": employee, "course_code": course, "enrollment_date": enrolled,
        "request_status": status, "exam_date": exam, "score": None if score is None else Decimal(score),
        "certification_expiry_date": expiry, "department_id": department, "created_date": T0,
    }


def review(i, item, decision, by="purser"):
    return {"call_id": i, "called_at": T0, "login": "ferry\\office", "object_name": "process_certification_review",
            "action_name": "EXECUTE", "queue_id": item, "review_decision": decision, "reviewed_by": by}


def result(i, request_id, exam, score):
    return {"call_id": i, "called_at": T0, "login": "ferry\\office", "object_name": "training_requests",
            "action_name": "UPDATE", "training_request_id": request_id, "exam_date": exam, "score": Decimal(score)}


@pytest.fixture
def ferry(spark):
    staff = {501: ("Bosun ", True), 502: ("bosun", True), 503: ("Oiler", True), 504: ("Oiler", False)}
    rows = {
        "department": [{"department_id": d, "name": n, "group_name": "Ship"}
                       for d, n in ((DECK, "Deck"), (ENGINE, "Engine"), (GALLEY, "Galley"))],
        "training_course": [
            {"course_code": c, "course_name": n, "validity_months": m, "is_mandatory": c == "RAFT", "created_date": T0}
            for c, n, m in (("RAFT", "Life rafts", 6), ("ROPE", "Mooring", 36))],
        "department_training_requirement": [
            {"requirement_id": i, "department_id": d, "course_code": c, "is_required": r, "created_date": T0}
            for i, d, c, r in ((1, DECK, "RAFT", True), (2, DECK, "ROPE", True), (3, ENGINE, "RAFT", True),
                               (4, ENGINE, "ROPE", False))],
        "employee": [{"business_entity_id": e, "job_title": t, "hire_date": D(2021, 5, 1), "current_flag": f}
                     for e, (t, f) in staff.items()],
        "person": [{"business_entity_id": e, "person_type": "EM", "first_name": f"F{e}", "last_name": f"L{e}"} for e in staff],
        "employee_department_history": [
            {"business_entity_id": e, "department_id": d, "start_date": s, "end_date": x} for e, d, s, x in (
                (501, GALLEY, D(2021, 5, 1), D(2022, 1, 31)), (501, DECK, D(2022, 2, 1), None), (502, DECK, D(2021, 5, 1), None),
                (503, ENGINE, D(2021, 5, 1), None), (504, DECK, D(2021, 5, 1), None))],
        "training_requests": [
            request(1, 501, "raft ", D(2024, 1, 5), "completed", D(2024, 4, 30), "70", D(2024, 10, 31), DECK),
            request(2, 501, "ROPE", D(2024, 2, 1), "Failed", D(2024, 3, 1), "49.99", None, DECK),
            request(3, 502, "RAFT", D(2024, 1, 5), "Completed", D(2024, 4, 29), "91", D(2024, 10, 30), DECK),
            request(4, 503, "RAFT", D(2024, 9, 1), " Pending", None, None, None, GALLEY),
        ],
        "principals": [{"login": "ferry\\deck_Mgr_41", "role_name": "HR_Manager"},
                       {"login": "ferry\\chief", "role_name": "HR_Admin"}],
    }
    return Tables.from_frames(spark, {name: frame(spark, name, rows.get(name, [])) for name in schemas.LANDED | schemas.LOGS})


def test_history_and_current_department(ferry, spark):
    rows = {r.training_request_id: (r.score_class, r.department_name) for r in reports.employee_training_history(ferry).collect()}
    assert rows == {1: ("Pass", "Deck"), 2: ("Fail", "Deck"), 3: ("Pass", "Deck"), 4: ("Not Graded", "Galley")}
    again = {"business_entity_id": 501, "department_id": ENGINE, "start_date": D(2022, 2, 1)}
    history = ferry["employee_department_history"].unionByName(frame(spark, "employee_department_history", [again]))
    got = {r.business_entity_id: r.department_id for r in reports.current_department(ferry.with_frames(employee_department_history=history)).collect()}
    assert got == {501: DECK, 502: DECK, 503: ENGINE, 504: DECK}


def test_exam_results(ferry, spark):
    calls = [result(1, 4, D(2024, 9, 1), "69.99"), result(2, 4, D(2024, 8, 31), "80"), result(3, 4, D(2024, 9, 30), "70"),
             result(4, 4, D(2024, 9, 30), "100.01"), result(5, 99, D(2024, 9, 30), "80")]
    out = workflows.record_exam_results(ferry.with_frames(procedure_calls=frame(spark, "procedure_calls", calls)), T0)
    assert [tuple(r) for r in out.result.collect()] == [(4, D(2024, 9, 30), Decimal("70.00"), "Completed", D(2025, 3, 30))]
    assert Counter(r.log_category for r in out.appends["error_log"].collect()) == {"Error": 3, "Audit": 1}


def test_sweep_warn_and_two_reviews_of_one_request(ferry, spark):
    swept = workflows.expiry_sweep(ferry, AS_OF, T0, actor="night job")
    assert [(r.queue_id, r.training_request_id, r.days_overdue) for r in swept.result.collect()] == [(1, 3, 1)]
    twice = frame(spark, "expired_certification_queue", [
        {"queue_id": 2, "training_request_id": 3, "business_employee_id": 502, "course_code": "RAFT",
         "expiry_date": D(2024, 10, 30), "days_overdue": 1, "queue_status": "Pending Review", "queued_date": T0}])
    t = ferry.with_frames(training_requests=swept.snapshots["training_requests"],
                          expired_certification_queue=swept.appends["expired_certification_queue"].unionByName(twice))
    assert workflows.notify_expiry_queue(t, T0).result.count() == 2
    t = t.with_frames(procedure_calls=frame(spark, "procedure_calls", [review(8, 2, "Terminated"), review(7, 1, " waived")]))
    out = workflows.process_certification_reviews(t, T0)
    audit = {r.error_message for r in out.appends["error_log"].collect() if "status changed" in r.error_message}
    assert audit == {"TrainingRequestID=3 status changed from [Expired] to [Completed] by ferry\\office",
                     "TrainingRequestID=3 status changed from [Completed] to [Failed] by ferry\\office"}
    final = {r.training_request_id: r.request_status for r in out.snapshots["training_requests"].collect()}
    assert final[3] == "Failed"


def test_department_in_effect_after_the_last_change(ferry):
    got = {r.training_request_id for r in quality.request_department_mismatch(ferry).collect()}
    assert got == {4}


def test_key_and_reference_audits(ferry, spark):
    assert quality.foreign_key_violations(ferry).count() == quality.unique_key_violations(ferry).count() == 0
    assert quality.active_uniqueness_violations(ferry).count() == quality.row_constraint_violations(ferry).count() == 0
    more = [request(4, 999, "SWIM", D(2024, 9, 1), "Pending"), request(5, 503, "raft", D(2024, 9, 2), "Completed"),
            request(6, 503, "RAFT", D(2024, 9, 2), "Lost", D(2024, 9, 3), "100.01")]
    t = ferry.with_frames(training_requests=ferry["training_requests"].unionByName(frame(spark, "training_requests", more)))
    assert quality.unique_key_violations(t).count() == 1
    assert quality.foreign_key_violations(t).count() == 2
    assert [tuple(r)[:2] for r in quality.active_uniqueness_violations(t).collect()] == [(503, "RAFT")]
    assert quality.row_constraint_violations(t).count() == 2


def test_access_audit(ferry, spark):
    grants = [("HR_Manager", "report", "EXECUTE", "GRANT"), ("Clerk", "report", "EXECUTE", "DENY")]
    logins = [("m", "HR_Manager"), ("both", "HR_Manager"), ("both", "Clerk"), ("root", "dbo")]
    calls = [{"call_id": i, "called_at": T0, "login": who, "object_name": "report", "action_name": act}
             for i, (who, act) in enumerate((("M", "EXECUTE"), ("both", "EXECUTE"), ("m", "DELETE"), ("root", "DELETE"), ("?", "EXECUTE")))]
    t = ferry.with_frames(
        role_grants=spark.createDataFrame(grants, schemas.LANDED["role_grants"]),
        principals=spark.createDataFrame(logins, schemas.LANDED["principals"]), procedure_calls=frame(spark, "procedure_calls", calls))
    assert {r.call_id: r.verdict for r in access.access_audit(t).collect()} == {
        0: "allowed", 1: "denied", 2: "not granted", 3: "allowed", 4: "not granted"}


def test_a_request_does_not_see_its_own_result(ferry, spark):
    def features(score):
        # The exam lies before the enrollment, as a few records have it.
        own = [request(7, 503, "RAFT", D(2024, 8, 1), "Failed", D(2024, 5, 1), score),
               request(8, 503, "ROPE", D(2024, 8, 1), "Failed", None, score)]
        t = ferry.with_frames(training_requests=ferry["training_requests"].unionByName(frame(spark, "training_requests", own)))
        return [tuple(r)[3:] for r in model.exam_features(t).filter("training_request_id = 7").collect()]

    assert features("10") == features("90")


def test_written_times_do_not_move_with_the_time_zone(ferry, spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        queued = workflows.expiry_sweep(ferry, AS_OF, T0).appends["expired_certification_queue"]
        assert queued.selectExpr("string(queued_date)").first()[0] == "2023-03-01 08:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_file_of_a_table_is_checked(ferry, spark, tmp_path):
    path = str(tmp_path / "department.parquet")
    ferry["department"].coalesce(1).write.parquet(path)
    ingest.check_schema(spark, str(tmp_path), "department")
    ferry["department"].drop("group_name").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ingest.SchemaMismatch, match="group_name"):
        ingest.check_schema(spark, str(tmp_path), "department")


def test_status_timeline(ferry, spark):
    def entry(i, text, category="Audit"):
        return {"error_log_id": i, "log_category": category, "error_message": text, "logged_date": T0 - dt.timedelta(days=i)}

    change = "TrainingRequestID={} status changed from [{}] to [{}] by {}".format
    log = [entry(3, change(3, "pending", "Completed ", "ferry\\office"), " audit"), entry(9, change(3, "Failed", "Expired", "a] by b")),
           entry(4, change(77, "Pending", "Lost", "x")), entry(5, change(3, "Pending", "Failed", "x"), "Error"),
           entry(6, change(3, "Pending", "Failed", "x").lower())]
    t = ferry.with_frames(error_log=frame(spark, "error_log", log + log[:1]))
    got = [tuple(r) for r in trails.request_status_timeline(t).orderBy("error_log_id").collect()]
    later = T0 - dt.timedelta(days=9)
    assert got == [
        (3, 3, 1, "Pending", "Completed", "ferry\\office", T0 - dt.timedelta(days=3), later, False, None),
        (4, 77, 1, "Pending", "Lost", "x", T0 - dt.timedelta(days=4), None, False, None),
        (9, 3, 2, "Failed", "Expired", "a] by b", later, None, True, False),
    ]


def _queued(i, request_id, employee, status, expiry=D(2024, 10, 30)):
    return {"queue_id": i, "training_request_id": request_id, "business_employee_id": employee, "course_code": "raft ",
            "expiry_date": expiry, "days_overdue": 1, "queue_status": status, "queued_date": T0}


def _note(i, kind, text):
    return {"notification_id": i, "business_employee_id": 502, "notification_type": kind, "message_text": text, "sent_date": T0}


def test_lapses_are_followed_to_their_renewal(ferry, spark):
    renewals = [request(8, 502, "RAFT", D(2024, 11, 1), "expired", D(2024, 11, 9), "80", D(2025, 5, 9)),
                request(9, 502, "RAFT", D(2024, 11, 1), "Completed", D(2024, 11, 4), "80", D(2024, 11, 3)),
                request(10, 502, "RAFT", D(2024, 11, 1), "Failed", D(2024, 11, 2), "8", D(2025, 5, 9))]
    reviews = [{"review_id": i, "training_request_id": 3, "review_decision": d, "reviewed_by": "purser", "review_date": T0}
               for i, d in ((2, " waived"), (1, "Terminated"))]
    t = ferry.with_frames(
        training_requests=ferry["training_requests"].unionByName(frame(spark, "training_requests", renewals)),
        expired_certification_queue=frame(spark, "expired_certification_queue", [_queued(1, 3, 502, "Resolved"), _queued(12, 1, 501, "Notified")]),
        notification_log=frame(spark, "notification_log", [_note(1, "Expiry Warning", "Certification for RAFT expired. QueueID=12")]),
        certification_release_review=frame(spark, "certification_release_review", reviews))
    got = {r.queue_id: tuple(r)[5:] for r in trails.lapse_follow_up(t, D(2024, 12, 1)).collect()}
    # Nine days from 31 October to 8 November; item 12 stays open for all of November and a day.
    assert got == {1: (None, "Waived", T0, D(2024, 11, 9), 9), 12: (T0, None, None, None, 31)}


def test_gaps_in_the_logs(ferry, spark):
    notes = [_note(1, "Enrollment Confirmation", "Enrolled. RequestID=1"), _note(2, "enrollment confirmation ", "Enrolled. RequestID=12"),
             _note(3, "Expiry Warning", "QueueID=11"), _note(4, "Expiry Warning", "RequestID=2")]
    items = [_queued(1, 3, 502, "notified"), _queued(11, 1, 501, "Notified"), _queued(5, 2, 501, "Resolved"), _queued(6, 4, 503, "Resolved")]
    reviews = [{"review_id": i, "training_request_id": r, "review_decision": "Waived", "reviewed_by": "purser", "review_date": T0}
               for i, r in ((1, 2), (2, 1))]
    log = [{"error_log_id": 1, "log_category": "Audit", "error_message": "Review completed for QueueID=5 Decision=Waived by purser", "logged_date": T0}]
    t = ferry.with_frames(
        notification_log=frame(spark, "notification_log", notes), expired_certification_queue=frame(spark, "expired_certification_queue", items),
        certification_release_review=frame(spark, "certification_release_review", reviews), error_log=frame(spark, "error_log", log))
    logs_only = {("confirmation_unmatched", 2), ("item_unreviewed", 6), ("review_unresolved", 2)}
    assert {tuple(r) for r in trails.workflow_trail_gaps(t, T0).collect()} == logs_only | {
        ("enrollment_unconfirmed", 2), ("enrollment_unconfirmed", 3), ("enrollment_unconfirmed", 4), ("item_unwarned", 1), ("review_unaudited", 2)}
    assert {tuple(r) for r in trails.workflow_trail_gaps(t, T0 + dt.timedelta(days=1)).collect()} == logs_only


def test_roles_at_call_time(ferry, spark):
    noon = dt.datetime(2024, 6, 3, 12)
    hour = dt.timedelta(hours=1)
    held = [(1, "MATE", "Clerk", noon, noon + hour), (2, "mate", "Clerk", noon, None), (3, "cook", "dbo", noon - hour, noon)]
    calls = [{"call_id": i, "called_at": when, "login": who, "object_name": "report", "action_name": "EXECUTE"}
             for i, (who, when) in enumerate((("mate", noon - hour), ("Mate", noon), ("cook", noon - hour), ("cook", noon)))]
    t = ferry.with_frames(
        role_grants=spark.createDataFrame([("Clerk", "report", "EXECUTE", "GRANT")], schemas.LANDED["role_grants"]),
        principals=spark.createDataFrame([("mate", "Clerk")], schemas.LANDED["principals"]),
        role_membership_history=spark.createDataFrame(held, schemas.LOGS["role_membership_history"]),
        procedure_calls=frame(spark, "procedure_calls", calls))
    assert {r.call_id: (r.verdict_then, r.verdict_today) for r in access.access_verdict_drift(t).collect()} == {
        0: ("not granted", "allowed"), 2: ("allowed", "not granted")}


def test_written_logs(ferry, spark):
    good = {"review_id": 1, "training_request_id": 1, "review_decision": "waived ", "reviewed_by": "x" * 100 + "  ", "review_notes": "n" * 500}
    bad = {"review_id": 2, "training_request_id": 99, "review_decision": "", "reviewed_by": " ", "review_notes": "n" * 501}
    log = [{"error_log_id": 1, "log_category": "audit "}, {"error_log_id": 2, "log_category": "Note", "error_message": "m" * 4001}] * 2
    t = ferry.with_frames(certification_release_review=frame(spark, "certification_release_review", [good, bad]),
                          error_log=frame(spark, "error_log", log[:3]))
    assert {tuple(r)[1:] for r in quality.written_log_violations(t).collect()} == {
        ("request_unknown", "2", 1), ("decision_value", "2", 1), ("reviewer_blank", "2", 1), ("notes_length", "2", 1),
        ("primary_key", "1", 2), ("category_value", "2", 1), ("message_length", "2", 1)}


def test_jobs_take_options_as_text(ferry, spark, tmp_path):
    for name in ("training_requests", "person", "employee", "training_course", "department"):
        ferry[name].write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = catalog.run("search_training_requests", spark, str(tmp_path), {"status": "completed", "employee": "502"}).collect()
    assert [r.training_request_id for r in rows] == [3]
    with pytest.raises(ValueError, match="colour"):
        catalog.run("search_training_requests", spark, str(tmp_path), {"colour": "red"})

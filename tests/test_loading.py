"""Loading under the schema's rules: who is refused, what is kept, and that one pass is enough."""

import datetime as dt

import pytest

from certloom.plans import loading
from certloom.sources import schemas
from certloom.sources.tables import Tables
from tests.test_rules import AS_OF, D, req, tables


def with_logs(spark, t, **rows):
    """``t`` with reviews and log entries from partial rows."""
    def frame(name):
        fields = schemas.LOGS[name].fields
        return spark.createDataFrame([tuple(r.get(f.name) for f in fields) for r in rows.get(name, [])], schemas.LOGS[name])

    return t.with_frames(**{name: frame(name) for name in ("certification_release_review", "error_log")})


def item(queue_id, request_id, emp=1, code="SAF-101", status="Notified"):
    return {"queue_id": queue_id, "training_request_id": request_id, "business_employee_id": emp, "course_code": code,
            "queue_status": status, "expiry_date": AS_OF}


def test_first_broken_rule_and_order_of_loading(spark, tmp_path):
    requests = [
        req(1, 1, "Completed", score=101),  # refused, so it does not block request 2
        req(2, 1, " pending"), req(2, 1, " pending"),  # an exact copy counts once
        req(3, 1, "Completed", code="saf-101 "),  # request 2 came first
        req(4, 1, "Failed"),
        req(5, 9, "Pending", code="NONE"),  # course before employee
        req(6, 2, "Expired", exam=D(2023, 12, 31), expiry=D(2023, 1, 1)),
        req(7, 2, "Pending", dept=8),
        req(8, 2, None, dept=None),
    ]
    t = tables(
        spark, training_requests=requests,
        expired_certification_queue=[item(2, 4), item(1, 4, status="Lost"), item(3, 4), item(4, 3), item(5, None), item(6, None)],
        notification_log=[{"notification_id": 1, "business_employee_id": 9, "message_text": " "},
                          {"notification_id": 2, "business_employee_id": 1, "message_text": "x" * 500 + "  "},
                          {"notification_id": 3, "business_employee_id": 1, "message_text": "x" * 501}],
    )
    t = with_logs(
        spark, t, certification_release_review=[{"review_id": 1, "training_request_id": 1, "review_decision": "?"},
                                                {"review_id": 2, "training_request_id": 2, "review_decision": "WAIVED "},
                                                {"review_id": 3, "training_request_id": 2, "reviewed_by": ""}],
        error_log=[{"error_log_id": 1, "log_category": "note"}, {"error_log_id": 2, "log_category": "AUDIT"}],
    )
    folder = str(tmp_path / "first")
    got = {tuple(r) for r in loading.load_with_quarantine(t, folder).collect()}
    assert got == {
        ("training_requests", 1, "score_range"), ("training_requests", 3, "active_duplicate"),
        ("training_requests", 5, "course_unknown"), ("training_requests", 6, "exam_order"),
        ("training_requests", 7, "department_unknown"),
        ("expired_certification_queue", 1, "status_value"), ("expired_certification_queue", 3, "request_duplicate"),
        ("expired_certification_queue", 4, "request_unknown"),
        ("certification_release_review", 1, "request_unknown"), ("certification_release_review", 3, "reviewer_blank"),
        ("notification_log", 1, "employee_unknown"), ("notification_log", 3, "message_length"),
        ("error_log", 1, "category_value"),
    }
    refused = loading.read_quarantine(spark, folder, "training_requests").filter("training_request_id = 3").first()
    assert (refused.course_code, refused.rule, refused.created_date) == ("saf-101 ", "active_duplicate", dt.datetime(2024, 1, 1))
    loaded = loading.read_loaded(spark, folder, "training_requests")
    assert sorted(r[0] for r in loaded.select("training_request_id").collect()) == [2, 4, 8]
    assert loaded.columns == schemas.TRAINING_REQUESTS.fieldNames()


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_loaded_rows_load_again_without_a_refusal(spark, data_dir, tmp_path, extract):
    t = Tables(spark, f"{data_dir}/{extract}")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    refused = loading.load_with_quarantine(t, first).count()
    clean = loading.loaded_tables(t, first)
    assert loading.load_with_quarantine(clean, second).count() == 0
    for name in loading.CHECKED:
        kept, bad = clean[name].count(), loading.read_quarantine(spark, first, name).count()
        assert kept + bad == t[name].distinct().count()
        refused -= bad
    assert refused == 0


def test_empty_tables(spark, tmp_path):
    t = with_logs(spark, tables(spark))
    assert loading.load_with_quarantine(t, str(tmp_path / "out")).count() == 0
    assert loading.read_loaded(spark, str(tmp_path / "out"), "error_log").count() == 0


def test_tables_are_dealt_by_their_number_of_rows(spark, data_dir, capsys):
    for name in ("training_requests", "notification_log", "error_log"):
        loading._check(Tables(spark, f"{data_dir}/sf0.001"), name, None).explain()
        assert "REPARTITION_BY_NUM" in capsys.readouterr().out, name

"""Approximate jobs stay within their stated error against exact DuckDB answers."""

import math

from certloom.plans import access, analytics
from tests.helpers import duck_connection


def test_daily_active_logins_within_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["call_day"]: r["logins_estimate"] for r in access.approx_daily_active_logins_job(spark, root).collect()}
    exact = dict(duck_connection(root).execute(
        "SELECT CAST(called_at AS DATE), count(DISTINCT lower(login)) FROM procedure_calls GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= (5 if n < 100 else 0.05 * n), (day, got[day], n)


def test_distinct_learners_within_error(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r["course_code"]: r["learners_estimate"] for r in analytics.approx_distinct_learners_job(spark, root).collect()}
    exact = dict(duck_connection(root).execute(
        "SELECT upper(trim(course_code)), count(DISTINCT business_employee_id) FROM training_requests GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= (5 if n < 100 else 0.05 * n), (code, got[code], n)


def test_score_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = analytics.approx_score_quantiles_job(spark, root).collect()
    con = duck_connection(root)
    scores = {}
    for code, score in con.execute(
        "SELECT upper(trim(course_code)), score FROM (SELECT DISTINCT * FROM training_requests) WHERE score IS NOT NULL"
    ).fetchall():
        scores.setdefault(code, []).append(float(score))
    assert {r["course_code"] for r in rows} == set(scores)
    for r in rows:
        values = sorted(scores[r["course_code"]])
        n = len(values)
        assert r["graded"] == n
        slack = max(1, math.ceil(0.01 * n))
        for p, got in ((0.5, r["p50_score"]), (0.9, r["p90_score"])):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == float(got)]
            assert ranks, (r["course_code"], got)
            assert min(abs(k - target) for k in ranks) <= slack, (r["course_code"], p, got)

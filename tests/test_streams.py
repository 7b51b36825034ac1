"""Streaming jobs: stopped and restarted midway, they end with the batch result."""

import datetime as dt
import os
import random
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from certloom.plans import workflows
from certloom.sources.tables import Tables
from certloom.streaming import streams
from tests.helpers import assert_same, duck_connection, normalise, spark_rows
from certloom import catalog


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file, in file order, as ``parts`` files."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _staged(src: str, parts: int):
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    files = _split(src, staging, parts)
    source = tempfile.mkdtemp(prefix="stream-source-")
    return files, source


def _move_in(files, source):
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))


def test_enrollment_stream_restart_equals_batch(spark, data_dir):
    root = f"{data_dir}/odd"
    files, source = _staged(f"{root}/procedure_calls.parquet", 4)
    work = tempfile.mkdtemp(prefix="enroll-stream-")
    _move_in(files[:2], source)
    streams.enrollment_stream(spark, source, root, work, max_files=1)
    _move_in(files[2:], source)
    final = streams.enrollment_stream(spark, source, root, work, max_files=1)
    batch = workflows.enroll_employees(Tables(spark, root)).result
    cols = final.columns
    assert normalise(spark_rows(final), cols) == normalise(spark_rows(batch.select(*cols)), cols)

    accepted = {(r.call_id, r.training_request_id) for r in final.filter("error_number is null").collect()}
    requests = streams.valid_enrollment_rows(spark, work, "training_requests").collect()
    assert {(r.call_id, r.training_request_id) for r in requests} == accepted and len(requests) == len(accepted)
    notes = streams.valid_enrollment_rows(spark, work, "notification_log").collect()
    assert {r.call_id for r in notes} == {c for c, _ in accepted} and len({r.notification_id for r in notes}) == len(notes)
    errors = streams.valid_enrollment_rows(spark, work, "error_log").collect()
    assert len({r.error_log_id for r in errors}) == len(errors) == final.filter("error_number is not null").count()


class State:
    """What the state function uses of Spark's group state."""

    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_pairs_of_a_group_are_settled_together():
    rng = random.Random(3)
    calls = [(rng.randrange(6), rng.choice("ab"), 2**60 + i, rng.random() < 0.4) for i in range(80)]
    arriving = rng.sample(calls, len(calls)) + calls[:10]
    state, errors, accepted = State(), {}, set()
    for start in range(0, len(arriving), 9):
        batch = pd.DataFrame(arriving[start : start + 9], columns=streams.REMEMBERED)
        for row in pd.concat(streams._settle_pairs((0,), iter([batch[:4], batch[4:]]), state)).itertuples():
            assert row.was_accepted == (row.call_id in accepted)
            errors[row.call_id] = None if pd.isna(row.error_number) else row.error_number
            (accepted.discard if errors[row.call_id] else accepted.add)(row.call_id)
    taken, expected = set(), {}
    for employee, code, call, fits in calls:
        expected[call] = 51005 if (employee, code) in taken else None if fits else 547
        taken |= {(employee, code)} if fits else set()
    assert errors == expected
    assert len(state.get[2]) < len(calls)


@pytest.fixture
def other_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_hourly_stream_restart_counts_late_rows(spark, data_dir, other_zone):
    # Rows of this extract arrive in no order at all, months apart.
    root = f"{data_dir}/odd"
    files, source = _staged(f"{root}/notification_log.parquet", 4)
    work = tempfile.mkdtemp(prefix="hourly-stream-")
    _move_in(files[:2], source)
    streams.notification_hourly_stream(spark, source, work, max_files=1)
    _move_in(files[2:], source)
    final = streams.notification_hourly_stream(spark, source, work, max_files=1)
    assert_same(final, duck_connection(root), catalog.oracle_sql("notification_hourly_stream"))


def test_call_sessions_whatever_the_arrival_order(spark, data_dir, other_zone):
    root = f"{data_dir}/odd"
    files, source = _staged(f"{root}/procedure_calls.parquet", 4)
    work = tempfile.mkdtemp(prefix="session-stream-")
    _move_in(files[2:], source)
    streams.call_sessions_stream(spark, source, work, max_files=1)
    _move_in(files[:2], source)
    final = streams.call_sessions_stream(spark, source, work, max_files=1)
    assert_same(final, duck_connection(root), catalog.oracle_sql("call_sessions"))


def test_late_calls_join_sessions_over_midnight(spark, tmp_path):
    def arrive(*calls):
        rows = [(i, dt.datetime(2024, 2, day, hour, minute), "Purser", name) for i, day, hour, minute, name in calls]
        frame = spark.createDataFrame(rows, "call_id long, called_at timestamp_ntz, login string, object_name string")
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "calls"))
        found = streams.call_sessions_stream(spark, str(tmp_path / "calls"), str(tmp_path / "work"))
        return sorted((r.session_start.day, r.session_start.minute, r.session_end.minute, r.calls, r.objects) for r in found.collect())

    assert arrive((1, 5, 23, 40, "a"), (2, 6, 0, 20, "b")) == [(5, 40, 40, 1, 1), (6, 20, 20, 1, 1)]
    # The late call lies within half an hour of both; call 2 arrives once more.
    assert arrive((3, 5, 23, 50, "a"), (2, 6, 0, 20, "b")) == [(5, 40, 20, 3, 2)]
    assert arrive((4, 6, 0, 51, "b")) == [(5, 40, 20, 3, 2), (6, 51, 51, 1, 1)]


def test_queue_notifications_once_per_item(spark, data_dir):
    root = f"{data_dir}/odd"
    files, source = _staged(f"{root}/expired_certification_queue.parquet", 3)
    work = tempfile.mkdtemp(prefix="queue-stream-")
    _move_in(files[:1], source)
    streams.queue_notification_stream(spark, source, root, work, max_files=1)
    _move_in(files[1:], source)
    final = streams.queue_notification_stream(spark, source, root, work, max_files=1)
    rows = final.collect()
    con = duck_connection(root)
    expected = {r[0] for r in con.execute(
        "SELECT DISTINCT queue_id FROM expired_certification_queue WHERE lower(trim(queue_status)) = 'pending review'"
    ).fetchall()}
    assert sorted(r["queue_id"] for r in rows) == sorted(expected)
    ids = [r["notification_id"] for r in rows]
    top = con.execute("SELECT max(notification_id) FROM notification_log").fetchone()[0]
    assert len(set(ids)) == len(ids) and min(ids) > top

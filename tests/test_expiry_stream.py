"""The continuous expiry sweep ends at the batch sweep's queue, whatever arrives when."""

import datetime as dt

from certloom.plans import workflows
from certloom.sources.tables import Tables, read_table
from certloom.streaming.expiry import expiry_sweep_stream


def test_batches_and_a_restart_equal_the_batch_sweep(spark, data_dir, tmp_path):
    root, source, work = f"{data_dir}/odd", str(tmp_path / "requests"), str(tmp_path / "work")
    parts = read_table(spark, root, "training_requests").randomSplit([1.0, 1.0, 1.0], seed=3)
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(source)
    expiry_sweep_stream(spark, source, root, work, max_files=1)
    # The second part arrives once more with the last one.
    parts[2].unionByName(parts[1]).coalesce(1).write.mode("append").parquet(source)
    found = expiry_sweep_stream(spark, source, root, work, max_files=1).collect()

    want = workflows.expiry_sweep(Tables(spark, root))
    assert {tuple(r)[1:] for r in found} == {tuple(r)[1:] for r in want.result.collect()}
    assert len({r.queue_id for r in found}) == len(found)
    assert min(r.queue_id for r in found) > read_table(spark, root, "expired_certification_queue").agg({"queue_id": "max"}).first()[0]
    messages = [r.error_message for r in spark.read.parquet(f"{work}/audit").collect()]
    assert sorted(messages) == sorted(r.error_message for r in want.appends["error_log"].collect())


def test_a_request_waits_until_its_expiry_has_passed(spark, data_dir, tmp_path):
    root, source, work = f"{data_dir}/sf0.001", str(tmp_path / "requests"), str(tmp_path / "work")
    requests = read_table(spark, root, "training_requests")
    rows = [(10**9 + i, 5, "saf-101 ", None, None, None, dt.date(2025, month, day), "completed", None, None)
            for i, (month, day) in enumerate([(7, 1), (7, 20), (9, 30)])]
    spark.createDataFrame(rows, requests.schema).write.parquet(source)

    def queued(as_of):
        return sorted((r.training_request_id - 10**9, r.days_overdue) for r in expiry_sweep_stream(spark, source, root, work, as_of=as_of).collect())

    assert queued(dt.date(2025, 7, 1)) == []
    assert queued(dt.date(2025, 7, 2)) == [(0, 1)]
    assert queued(dt.date(2025, 7, 21)) == [(0, 1), (1, 1)]
    assert queued(dt.date(2025, 12, 1)) == [(0, 1), (1, 1), (2, 62)]

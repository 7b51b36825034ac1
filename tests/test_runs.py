"""Write jobs started one by one build on each other's stored output."""

import pytest

from certloom import catalog
from certloom.plans import runs, workflows


def states(df):
    return {r.training_request_id: tuple(r) for r in df.collect()}


def test_a_run_that_broke_off_leaves_no_trace(spark, data_dir, tmp_path, monkeypatch):
    root, folder = f"{data_dir}/odd", str(tmp_path / "runs")
    store = runs.RunStore(spark, root, folder)
    before = store.tables()
    out = workflows.expiry_sweep(before)

    def fails(df, path):
        if path.endswith("error_log_added"):
            raise OSError("disk full")
        return write(df, path)

    write = runs.write_snapshot
    monkeypatch.setattr(runs, "write_snapshot", fails)
    with pytest.raises(OSError):
        store.add("expiry_sweep", before, out)
    monkeypatch.undo()
    assert store.complete_runs() == []
    assert store.tables()["expired_certification_queue"].count() == before["expired_certification_queue"].count()

    # The job repeated from the command line's entry, and a second time: nothing is left to queue.
    first = catalog.run("expiry_sweep", spark, root, {}, folder).count()
    assert first == out.result.count() > 0
    assert catalog.run("expiry_sweep", spark, root, {}, folder).count() == 0
    queue = catalog.run("queue_backlog_aging", spark, root, {}, folder)
    assert queue.agg({"items": "sum"}).first()[0] == before["expired_certification_queue"].count() + first

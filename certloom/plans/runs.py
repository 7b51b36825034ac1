"""Write jobs that build on each other's stored output, started one by one.

An extract is never changed. Every run stores the tables it replaces and the rows it
adds in a folder of its own, and lists them in the store's index when all are written.
A later run reads the extract with all listed runs on top: the newest copy of a table,
and the rows that were added since. A run that broke off is not listed, so it leaves no
trace and can simply be repeated. Logs are never rewritten, only added to.

Runs of one store follow each other; two at the same time would not see each other.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.operators.ordered import max_id
from certloom.plans.history import KEYS, NUMBERED_FROM_ONE, without_copies, workflow_steps
from certloom.plans.reports import EXTRACT_DATE
from certloom.plans.workflows import WorkflowResult
from certloom.session import new_run_dir
from certloom.sources.tables import Tables, write_snapshot

INDEX = "run long, job string, table_name string, added boolean, folder string"


class RunStore:
    """The runs stored below ``folder`` on top of the extract at ``root``."""

    def __init__(self, spark: SparkSession, root: str, folder: str, extract: Tables | None = None) -> None:
        """``extract``: the tables at ``root`` if ``without_copies`` has read them already; they never change."""
        self.spark, self.root, self.folder = spark, root, folder.rstrip("/")
        self.extract = extract

    def complete_runs(self) -> list:
        """One row per table of every complete run, oldest first."""
        try:
            return self.spark.read.schema(INDEX).parquet(f"{self.folder}/index").orderBy("run", "added").collect()
        except AnalysisException:  # nothing was stored yet
            return []

    def tables(self) -> Tables:
        """The extract as all complete runs left it, copies of rows removed from the tables that runs change."""
        t = self.extract = self.extract or without_copies(Tables(self.spark, self.root))
        changed = {name: t[name] for name in KEYS}
        for row in self.complete_runs():
            schema = t[row.table_name].schema
            stored = self.spark.read.schema(schema).parquet(f"{self.folder}/{row.folder}")
            changed[row.table_name] = changed[row.table_name].unionByName(stored) if row.added else stored
        return t.with_unique_frames(**changed)

    def add(self, job: str, before: Tables, out: WorkflowResult) -> DataFrame:
        """Store what ``job`` decided on ``before`` as a complete run and return its result read back."""
        number = max((row.run for row in self.complete_runs()), default=0) + 1
        run = f"{number:06d}-{job}-{uuid.uuid4().hex[:12]}"
        index = []
        for name, rows in out.snapshots.items():
            write_snapshot(rows.select(*before[name].columns), f"{self.folder}/{run}/{name}")
            index.append((number, job, name, False, f"{run}/{name}"))
        for name, rows in out.appends.items():
            rows = rows.select(*before[name].columns)
            if name in NUMBERED_FROM_ONE:
                rows = rows.withColumn(KEYS[name], F.col(KEYS[name]) + max_id(before[name], KEYS[name]))
            write_snapshot(rows, f"{self.folder}/{run}/{name}_added")
            index.append((number, job, name, True, f"{run}/{name}_added"))
        result = write_snapshot(out.result, f"{self.folder}/{run}/result")
        # One file, which appears under its name when it is complete.
        self.spark.createDataFrame(index, INDEX).coalesce(1).write.mode("append").parquet(f"{self.folder}/index")
        return result


def request_states(t: Tables) -> DataFrame:
    """The current state of every training request, with its newest queue item."""
    items = t["expired_certification_queue"].groupBy("training_request_id").agg(
        F.max(F.struct("queue_id", c.queue_status("queue_status").alias("queue_status"))).alias("item")
    )
    requests = t["training_requests"].select(
        "training_request_id", "exam_date", "score", "certification_expiry_date", c.request_status().alias("request_status")
    )
    return requests.join(items, "training_request_id", "left").select(*requests.columns, "item.queue_id", "item.queue_status")


def chained_workflow_runs(
    spark: SparkSession, root: str, folder: str | None = None, as_of: dt.date = EXTRACT_DATE
) -> DataFrame:
    """Enroll, record exam results, sweep, warn and review as separate runs; return every request's final state.

    Each run knows the earlier ones from the store alone, so the runs could as well
    be separate applications on separate days.
    """
    folder = folder or new_run_dir(spark, "chained_workflow_runs")
    extract = without_copies(Tables(spark, root))
    for job, run in workflow_steps(as_of).items():
        store = RunStore(spark, root, folder, extract)
        before = store.tables()
        store.add(job, before, run(before))
    return request_states(RunStore(spark, root, folder, extract).tables())


def chained_workflow_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return chained_workflow_runs(spark, root)

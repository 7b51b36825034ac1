"""Expire and queue certifications continuously, as requests arrive and as their expiry dates pass.

Arriving requests are stored by expiry month and wait there. Moving the date on takes up
only what has become due since: requests that arrived after the last sweep, and months
that its date had not passed. Nothing is compared with earlier queue items.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from certloom.functions import canonical as c
from certloom.operators.changes import status_change_message
from certloom.operators.ordered import assign_ids, max_id
from certloom.plans import workflows
from certloom.plans.reports import EXTRACT_DATE, _d
from certloom.session import new_run_dir
from certloom.sources import schemas
from certloom.sources.tables import Tables, table_location
from certloom.streaming.streams import _read_sink, _stored_once, _write_batch, read_stream, run_to_end

WAITING = StructType([
    StructField("training_request_id", LongType()), StructField("business_employee_id", LongType()),
    StructField("course_code", StringType()), StructField("expiry_date", DateType()), StructField("status", StringType()),
    StructField("queued", LongType()), StructField("month", DateType()),
])
SWEEPS = StructType([StructField("as_of", DateType()), StructField("last_batch", LongType()), StructField("last_queue_id", LongType())])


def expiry_sweep_stream(
    spark: SparkSession, source: str, tables_root: str, work_dir: str, max_files: int | None = None,
    as_of: dt.date = EXTRACT_DATE,
) -> DataFrame:
    """Take in arrived requests, sweep up to ``as_of`` and return all queue items so far.

    ``as_of`` only moves forward from run to run. A copy of a request is dropped by
    Spark's keyed state, also in a later run. Each sweep adds to ``queue`` (the new
    items), ``statuses`` (Completed requests that are now Expired) and ``audit`` (one row
    for each of these) below ``work_dir``, and counts once it is listed in ``sweeps``.
    """
    t = Tables(spark, tables_root)
    queue = _stored_once(spark, f"{work_dir}/extracted_queue", lambda: t["expired_certification_queue"].select("queue_id", "training_request_id"))
    queued = queue.groupBy("training_request_id").agg(F.max("queue_id").alias("queued"))

    stream = read_stream(spark, source, schemas.TRAINING_REQUESTS, max_files).select(
        "training_request_id", "business_employee_id", c.code_key("course_code").alias("course_code"),
        F.col("certification_expiry_date").alias("expiry_date"), c.request_status("request_status").alias("status"),
    )
    can_lapse = F.col("expiry_date").isNotNull() & F.col("status").isin(c.COMPLETED, c.EXPIRED, c.FAILED)
    arrived = stream.filter(can_lapse).dropDuplicates(["training_request_id"]).withColumn("month", F.trunc("expiry_date", "month"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.join(queued, "training_request_id", "left"), f"{work_dir}/waiting", batch_id, "month")

    run_to_end(arrived, handle, f"{work_dir}/checkpoint")
    _sweep(spark, work_dir, as_of, max_id(queue, "queue_id"))
    return _read_sink(spark, f"{work_dir}/queue", schemas.EXPIRED_CERTIFICATION_QUEUE).drop("batch")


def _sweep(spark: SparkSession, work_dir: str, as_of: dt.date, first_id: int) -> None:
    """Queue what became due since the last sweep. A sweep that broke off is done again under its number."""
    waiting = _read_sink(spark, f"{work_dir}/waiting", WAITING)
    last_batch = waiting.agg(F.max("batch")).first()[0]
    earlier = _read_sink(spark, f"{work_dir}/sweeps", SWEEPS).orderBy(F.desc("batch")).first()
    number = earlier.batch + 1 if earlier else 0
    due = waiting.filter((F.col("expiry_date") < _d(as_of)) & (F.col("month") <= _d(as_of)))
    if earlier:
        if as_of < earlier.as_of:
            raise ValueError(f"the date can't move back from {earlier.as_of} to {as_of}")
        passed = (F.col("month") >= F.trunc(_d(earlier.as_of), "month")) & (F.col("expiry_date") >= _d(earlier.as_of))
        due = due.filter((F.col("batch") > F.lit(earlier.last_batch)) | passed)
        first_id = earlier.last_queue_id

    now = dt.datetime.combine(as_of, dt.time())
    items = assign_ids(due.filter("queued is null"), ["training_request_id"], "queue_id", first_id).select(
        "queue_id", "training_request_id", "business_employee_id", "course_code", "expiry_date",
        F.datediff(_d(as_of), "expiry_date").alias("days_overdue"), F.lit(c.PENDING_REVIEW).alias("queue_status"),
        workflows._ts(now).alias("queued_date"),
    )
    _write_batch(items, f"{work_dir}/queue", number)
    expired = due.filter(F.col("status") == c.COMPLETED)
    _write_batch(expired.select("training_request_id", F.lit(c.EXPIRED).alias("request_status")), f"{work_dir}/statuses", number)
    message = status_change_message(F.col("training_request_id"), F.col("status"), F.lit(c.EXPIRED), F.lit(workflows.DEFAULT_ACTOR))
    audit = assign_ids(expired, ["training_request_id"], "error_log_id").withColumns(
        {"error_message": message, "error_number": F.lit(None).cast("int")}
    )
    _write_batch(workflows.log_rows(audit, "Audit", None, now), f"{work_dir}/audit", number)

    stored = _read_sink(spark, f"{work_dir}/queue", schemas.EXPIRED_CERTIFICATION_QUEUE).filter(F.col("batch") == number)
    done = [(as_of, -1 if last_batch is None else last_batch, max(first_id, max_id(stored, "queue_id")))]
    _write_batch(spark.createDataFrame(done, SWEEPS), f"{work_dir}/sweeps", number)


def expiry_sweep_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return expiry_sweep_stream(spark, table_location(spark, root, "training_requests"), root, new_run_dir(spark, "expiry_sweep_stream"))

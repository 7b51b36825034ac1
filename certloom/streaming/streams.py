"""Continuous jobs over tables that keep growing: calls, the queue and the notification log.

Each job reads its table with Spark's file stream source and writes through
``foreachBatch`` into a sink folder partitioned by micro-batch id.  A batch
always overwrites only its own ``batch=<id>`` partition, so a batch that is
re-run after a failure replaces its earlier attempt instead of adding to it,
and the query checkpoint records which files have been read, so a restart
neither repeats nor skips input.  Readers take the rows of the latest batch
per key (windowed counts) or all batches (append-only outputs).

* ``notification_hourly_stream`` and ``access_denial_stream`` count per hour
  of event time.  Rows may arrive in any order and however late: each batch
  recounts the hours it touches.
* ``call_sessions_stream`` regroups the days of the logins that a batch touches.
* ``queue_notification_stream`` warns once per queue item awaiting review:
  the streaming state store drops items already seen, across restarts.
* ``enrollment_stream`` decides enrollment calls as they arrive with the same
  rules as the batch job.  Calls can arrive out of call-id order, and a lower
  call id can take an (employee, course) pair from a higher one: keyed state
  remembers the calls of each pair that may still change, and counts per range
  of call ids give each accepted call its request id.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from certloom.functions import canonical as c
from certloom.operators.changes import OWNED
from certloom.operators.ordered import assign_ids, counts_by_range, max_id, number_by_range
from certloom.plans import access, workflows
from certloom.plans.reports import current_department
from certloom.session import new_run_dir
from certloom.sources import schemas, views
from certloom.sources.tables import Tables, table_location


STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, location: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream a table stored as a folder of Parquet files, or as one local Parquet file.

    The file stream source watches folders; a single local file is watched
    through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if os.path.isfile(location):
        folder, name = os.path.split(location)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(location)


def _write_batch(df: DataFrame, path: str, batch_id: int, *parts: str) -> None:
    if parts:  # few files per folder: Spark gathers its rows, splitting only what is large
        df = df.hint("rebalance", *[F.col(p) for p in parts])
    df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch", *parts).parquet(path)


def _read_sink(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """Rows of a batch-partitioned sink, optionally only of batches before ``before``.

    A sink that has not been written yet reads as empty.
    """
    full = StructType(list(schema.fields) + [StructField("batch", LongType(), True)])
    try:
        df = spark.read.schema(full).parquet(path)
        df.schema  # resolves the path now, so a missing sink is caught here
    except AnalysisException:
        return spark.createDataFrame([], full)
    return df.filter(F.col("batch") < before) if before is not None else df


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch per key (windowed counts are re-emitted when they change)."""
    best = df.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return df.join(best, keys + ["batch"]).drop("batch")


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", state_partitions: int | None = None) -> None:
    """Process everything available now, batch by batch, then stop.

    A new query keeps its state in ``state_partitions`` partitions (default:
    the cluster's default parallelism); a restarted query keeps the count
    recorded in its checkpoint.  State lives in RocksDB, so it may outgrow the
    executors' memory.  The session's settings are restored afterwards.
    """
    spark = stream.sparkSession
    settings = {
        "spark.sql.shuffle.partitions": str(state_partitions or spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    }
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = (
            stream.writeStream.outputMode(output_mode).foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# ---------------------------------------------------------------- windowed counts

def _hour_of(col: str):
    """The hour a wall-clock time falls in, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def _count_by_hour(
    stream: DataFrame, work_dir: str, prepare: Callable[[DataFrame], DataFrame], keys: list[str], counts: list[Column]
) -> DataFrame:
    """Keep counts per ``window_start`` and ``keys`` exact as rows arrive, however late.

    ``prepare`` maps arriving rows to the few columns that count, ``window_start``
    and the row's id among them.  Each batch stores these by day, then recounts
    the hours it touched from the days they lie in, taking repeated rows once.
    """
    spark = stream.sparkSession
    stored, sink = f"{work_dir}/rows", f"{work_dir}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).withColumn("day", F.to_date("window_start"))
        _write_batch(rows.distinct(), stored, batch_id, "day")
        so_far = _read_sink(spark, stored, rows.schema, batch_id + 1)
        hours = so_far.filter(F.col("batch") == batch_id).select("day", "window_start").distinct()
        days = [r["day"] for r in hours.select("day").distinct().collect()]
        touched = so_far.filter(F.col("day").isin(days)).join(hours, ["day", "window_start"], "left_semi")
        recounted = touched.drop("batch").distinct().groupBy("window_start", *keys).agg(*counts)
        _write_batch(recounted, sink, batch_id)

    run_to_end(stream, handle, f"{work_dir}/checkpoint")
    schema = prepare(spark.createDataFrame([], stream.schema)).groupBy("window_start", *keys).agg(*counts).schema
    return _latest_per_key(_read_sink(spark, sink, schema), ["window_start", *keys])


def notification_hourly_stream(
    spark: SparkSession, source: str, work_dir: str, max_files: int | None = None
) -> DataFrame:
    """Run the hourly notification counts over ``source`` and return the final counts."""
    def prepare(notes: DataFrame) -> DataFrame:
        return notes.select(
            "notification_id", _hour_of("sent_date").alias("window_start"),
            c.notification_type("notification_type").alias("notification_type"),
        )

    stream = read_stream(spark, source, schemas.NOTIFICATION_LOG, max_files)
    counts = [F.count(F.lit(1)).alias("notifications")]
    return _count_by_hour(stream, work_dir, prepare, ["notification_type"], counts)


def access_denial_stream(
    spark: SparkSession, source: str, tables_root: str, work_dir: str, max_files: int | None = None
) -> DataFrame:
    """Run the refused-call counts over streamed calls and return the final counts."""
    t = Tables(spark, tables_root)

    def prepare(calls: DataFrame) -> DataFrame:
        judged = access.judged_calls(t.with_frames(procedure_calls=calls))
        return judged.filter(F.col("verdict").isin(access.DENIED, access.NOT_GRANTED)).select(
            "call_id", _hour_of("called_at").alias("window_start"), F.lower("login").alias("login"), "verdict"
        )

    stream = read_stream(spark, source, schemas.PROCEDURE_CALLS, max_files)
    counts = [
        F.count_if(F.col("verdict") == access.DENIED).alias("denied"),
        F.count_if(F.col("verdict") == access.NOT_GRANTED).alias("not_granted"),
    ]
    return _count_by_hour(stream, work_dir, prepare, ["login"], counts)


# ---------------------------------------------------------------- call sessions

DAY_SESSIONS = StructType([
    StructField("login", StringType()), StructField("day", DateType()),
    StructField("start", TimestampNTZType()), StructField("end", TimestampNTZType()),
    StructField("calls", LongType()), StructField("object_names", ArrayType(StringType())),
])


def call_sessions_stream(
    spark: SparkSession, source: str, work_dir: str, max_files: int | None = None,
    gap_minutes: int = access.SESSION_GAP_MINUTES,
) -> DataFrame:
    """Keep each login's call sessions up to date as calls arrive, however late; return the sessions.

    A batch stores its calls by day and regroups only the days of the logins it
    touches, from all their calls, taking repeated ones once.  Sessions that cross
    midnight are joined on reading (``read_call_sessions``), from one short row per
    session and day.
    """
    stored = f"{work_dir}/calls"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "call_id", F.lower("login").alias("login"), "called_at", "object_name", F.to_date("called_at").alias("day")
        )
        _write_batch(rows.distinct(), stored, batch_id, "day")
        so_far = _read_sink(spark, stored, rows.schema, batch_id + 1)
        touched = so_far.filter(F.col("batch") == batch_id).select("login", "day").distinct()
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        calls = so_far.filter(F.col("day").isin(days)).join(touched, ["login", "day"], "left_semi").drop("batch").distinct()
        labelled = access.label_sessions(calls, ["login", "day"], "called_at", "called_at", gap_minutes)
        regrouped = labelled.groupBy("login", "day", "session").agg(
            F.min("called_at").alias("start"), F.max("called_at").alias("end"), F.count(F.lit(1)).alias("calls"),
            F.collect_set("object_name").alias("object_names"),
        )
        _write_batch(regrouped.drop("session"), f"{work_dir}/day_sessions", batch_id)

    run_to_end(read_stream(spark, source, schemas.PROCEDURE_CALLS, max_files), handle, f"{work_dir}/checkpoint")
    return read_call_sessions(spark, work_dir, gap_minutes)


def read_call_sessions(spark: SparkSession, work_dir: str, gap_minutes: int = access.SESSION_GAP_MINUTES) -> DataFrame:
    """The sessions of all calls that the stream in ``work_dir`` has seen so far."""
    days = _latest_per_key(_read_sink(spark, f"{work_dir}/day_sessions", DAY_SESSIONS), ["login", "day"])
    labelled = access.label_sessions(days, ["login"], "start", "end", gap_minutes)
    return labelled.groupBy("login", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("calls").alias("calls"),
        F.size(F.array_distinct(F.flatten(F.collect_set("object_names")))).cast("bigint").alias("objects"),
    ).drop("session")


# ---------------------------------------------------------------- queue warnings

def _queue_notices(batch: DataFrame, base_id: int, now: dt.datetime) -> DataFrame:
    items = batch
    msg = F.concat(
        F.lit("Certification for "), c.code_key("course_code"), F.lit(" expired on "), c.fmt_date("expiry_date"),
        F.lit(" ("), F.col("days_overdue").cast("string"), F.lit(" days overdue). QueueID="),
        F.col("queue_id").cast("string"),
    )
    rows = items.select(
        "queue_id", "business_employee_id", F.lit(c.EXPIRY_WARNING).alias("notification_type"),
        msg.alias("message_text"),
    )
    return assign_ids(rows, ["queue_id"], "notification_id", base_id).select(
        "queue_id", "notification_id", "business_employee_id", "notification_type", "message_text",
        workflows._ts(now).alias("sent_date"),
    )


def queue_notification_stream(
    spark: SparkSession, source: str, tables_root: str, work_dir: str, max_files: int | None = None,
    now: dt.datetime = workflows.RUN_TIME,
) -> DataFrame:
    """Warn once per queue item awaiting review as items arrive; return every warning sent.

    Items are de-duplicated on ``queue_id`` by the streaming state store, so a
    batch only looks up its own keys (the state is checkpointed with the query
    and survives restarts).  Notification ids continue from the largest id
    already issued, kept as one small row per batch in ``issued``.
    """
    sink, issued = f"{work_dir}/notifications", f"{work_dir}/issued"
    log_max = workflows.max_id(Tables(spark, tables_root)["notification_log"], "notification_id")
    out_schema = StructType([
        schemas.EXPIRED_CERTIFICATION_QUEUE["queue_id"], schemas.NOTIFICATION_LOG["notification_id"],
        schemas.NOTIFICATION_LOG["business_employee_id"], schemas.NOTIFICATION_LOG["notification_type"],
        schemas.NOTIFICATION_LOG["message_text"], schemas.NOTIFICATION_LOG["sent_date"],
    ])
    issued_schema = StructType([StructField("max_id", LongType(), True)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        high = _read_sink(spark, issued, issued_schema, before=batch_id).agg(F.max("max_id")).first()[0]
        base = max(log_max, high or 0)
        _write_batch(_queue_notices(batch, base, now), sink, batch_id)
        top = _read_sink(spark, sink, out_schema).filter(F.col("batch") == batch_id).agg(
            F.max("notification_id").alias("max_id")
        )
        _write_batch(top.select(F.coalesce("max_id", F.lit(base)).cast("bigint").alias("max_id")), issued, batch_id)

    stream = read_stream(spark, source, schemas.EXPIRED_CERTIFICATION_QUEUE, max_files)
    waiting = stream.filter(c.queue_status("queue_status") == c.PENDING_REVIEW).dropDuplicates(["queue_id"])
    run_to_end(waiting, handle, f"{work_dir}/checkpoint")
    return _read_sink(spark, sink, out_schema).drop("batch", "sent_date")


# ---------------------------------------------------------------- enrollments

#: Call ids whose accepted calls are counted together.
RANGE_CALLS = 100_000

ENROLL_LOG = StructType([
    schemas.PROCEDURE_CALLS["call_id"], schemas.PROCEDURE_CALLS["business_employee_id"],
    StructField("code", StringType()), schemas.PROCEDURE_CALLS["enrollment_date"],
    schemas.PROCEDURE_CALLS["department_id"], StructField("error_number", IntegerType()),
    StructField("decided", BooleanType()), StructField("was_accepted", BooleanType()),
])
#: Groups that the (employee, course) pairs are dealt to. Each call of the state function
#: costs about as much as a thousand pairs, so it settles the pairs of a whole group.
PAIR_GROUPS = 1024
#: What the state remembers of a call, as one array each.
REMEMBERED = ["business_employee_id", "code", "call_id", "department_fits"]
#: Stands for the accepted call of a pair without one; above all call ids.
NO_CALL = np.iinfo(np.int64).max

RANGE_COUNTS = StructType([StructField("range", LongType()), StructField("n", LongType())])


def _settle_pairs(key: tuple, calls: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Decide the calls for a group's employees and courses again when some arrive.

    The lowest call with a valid department is accepted and refuses all later ones
    for the same employee and course. Only calls up to that one can still change, so
    only they are remembered.
    """
    together = pd.concat(calls)[REMEMBERED].assign(known=False)
    if state.exists:
        together = pd.concat([pd.DataFrame(dict(zip(REMEMBERED, state.get))).assign(known=True), together])
    together = together.drop_duplicates(REMEMBERED[:3], ignore_index=True)
    ids, known = together["call_id"], together["known"]
    pair = [together["business_employee_id"], together["code"]]

    def winners(fits: pd.Series) -> pd.Series:
        return ids.where(fits, NO_CALL).groupby(pair).transform("min")

    def verdicts(winner: pd.Series) -> np.ndarray:
        return np.select([ids == winner, ids < winner], [0, 547], 51005)

    winner = winners(together["department_fits"])
    before, now = verdicts(winners(together["department_fits"] & known)), verdicts(winner)
    remembered = together[ids <= winner]
    state.update(tuple(remembered[name].tolist() for name in REMEMBERED))
    changed = ~known | (before != now)
    yield pd.DataFrame({
        "call_id": ids, "error_number": pd.arrays.IntegerArray(now.astype("int32"), now == 0), "was_accepted": known & (before == 0),
    })[changed]


def _stored_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, written by the first run and read by all later ones."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        make().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def enrollment_stream(
    spark: SparkSession, source: str, tables_root: str, work_dir: str, max_files: int | None = None,
) -> DataFrame:
    """Decide enrollment calls as they arrive; return the latest decision per call.

    What the tables say about a call is settled when it arrives. Which call takes an
    (employee, course) pair depends on the pair's other calls: Spark's keyed state
    remembers those that a lower call id could still change, for groups of pairs, so a
    batch looks up the groups of its own calls and never reads earlier decisions.

    Stores below ``work_dir``, each partitioned by micro-batch, so that a retried
    batch overwrites its own rows:

    * ``decisions``: arrived calls, and every decision taken or changed;
    * ``accepted``: by how much the batch changed the number of accepted calls per
      range of call ids. Request ids follow the order of call ids, and a late call
      moves those of later ranges by changing one count;
    * ``changes/<table>``: new requests, confirmations and error rows with their
      ``call_id``. A later decision on the same call withdraws them;
      ``valid_enrollment_rows`` reads those that hold.
    """
    t = Tables(spark, tables_root)
    active = _stored_once(spark, f"{work_dir}/active_pairs", lambda: workflows.active_pairs(t))
    home = _stored_once(spark, f"{work_dir}/departments", lambda: current_department(t).select(
        F.col("business_entity_id").alias("business_employee_id"), F.col("department_id").alias("_home")
    ))
    _stored_once(spark, f"{work_dir}/first_ids", lambda: spark.createDataFrame(
        [(max_id(t["training_requests"], "training_request_id"), max_id(t["notification_log"], "notification_id"))],
        "request long, note long",
    ))

    stream = read_stream(spark, source, schemas.PROCEDURE_CALLS, max_files)
    calls = stream.filter((F.col("object_name") == "enroll_employee") & (F.col("action_name") == "EXECUTE"))
    calls = workflows.read_enrollment_calls(calls, workflows.EXTRACT_DATE)
    checked = workflows.check_enrollments(t, calls, active).join(home, "business_employee_id", "left")
    arrived = checked.select(
        "call_id", "business_employee_id", "code", "enrollment_date",
        F.coalesce("department_id", "_home").alias("department_id"), F.col("first_error").cast("int").alias("error_number"),
        F.col("first_error").isNotNull().alias("decided"), F.lit(False).alias("was_accepted"),
    )
    settled = (
        checked.filter("first_error is null")
        .select(*REMEMBERED, F.pmod(F.xxhash64("business_employee_id", "code"), F.lit(PAIR_GROUPS)).alias("pair_group"))
        .groupBy("pair_group")
        .applyInPandasWithState(
            _settle_pairs, "call_id long, error_number int, was_accepted boolean",
            "employees array<long>, codes array<string>, call_ids array<long>, department_fits array<boolean>",
            "append", GroupStateTimeout.NoTimeout,
        )
        .withColumn("decided", F.lit(True))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.distinct(), f"{work_dir}/decisions", batch_id)
        log = _read_sink(spark, f"{work_dir}/decisions", ENROLL_LOG).filter(F.col("batch") == batch_id)
        change = (F.col("decided") & F.col("error_number").isNull()).cast("int") - F.col("was_accepted").cast("int")
        _write_batch(counts_by_range(log, "call_id", change, RANGE_CALLS), f"{work_dir}/accepted", batch_id)

        decided = _latest_enrollments(log)
        ids = {name: F.lit(None).cast("bigint") for name in ("training_request_id", "notification_id")}
        ok = decided.filter("error_number is null").withColumns(ids)
        rejected = decided.filter("error_number is not null").select(
            "call_id", F.lit(None).cast("bigint").alias("error_log_id"), "error_number",
            workflows._message(workflows.ENROLL_MESSAGES).alias("error_message"),
        )
        now, keep = workflows.RUN_TIME, ["call_id"]
        for name, rows in {
            "training_requests": workflows.enrolled_requests(ok, now, keep),
            "notification_log": workflows.enrollment_confirmations(ok, now, keep),
            "error_log": workflows.log_rows(rejected, "Error", "enroll_employee", now, keep),
        }.items():
            _write_batch(rows, f"{work_dir}/changes/{name}", batch_id)

    run_to_end(arrived.unionByName(settled, allowMissingColumns=True), handle, f"{work_dir}/checkpoint")
    return _numbered_enrollments(spark, work_dir).select(
        "call_id", "error_number", "training_request_id", F.col("code").alias("course_code"), "enrollment_date", "department_id"
    )


def _latest_enrollments(log: DataFrame) -> DataFrame:
    """Each decided call of the log with its latest decision, and the batch that took it."""
    when = F.when(F.col("decided"), F.col("batch"))
    fields = ["business_employee_id", "code", "enrollment_date", "department_id"]
    latest = log.groupBy("call_id").agg(
        *[F.max(name).alias(name) for name in fields], F.max_by("error_number", when).alias("error_number"),
        F.max(when).alias("batch"),
    )
    return latest.filter("batch is not null")


def _numbered_enrollments(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest decisions with the ids of the request and the confirmation of each accepted call."""
    latest = _latest_enrollments(_read_sink(spark, f"{work_dir}/decisions", ENROLL_LOG))
    counts = _read_sink(spark, f"{work_dir}/accepted", RANGE_COUNTS)
    ranked = number_by_range(latest, "call_id", F.col("error_number").isNull(), counts, RANGE_CALLS, "_rank")
    request, note = spark.read.parquet(f"{work_dir}/first_ids").first()
    return ranked.withColumns({"training_request_id": F.col("_rank") + request, "notification_id": F.col("_rank") + note}).drop("_rank")


def valid_enrollment_rows(spark: SparkSession, work_dir: str, table: str) -> DataFrame:
    """Rows that the enrollment stream appended to ``table`` and no later decision withdrew.

    ``table`` is training_requests, notification_log or error_log.  There is one
    request and one confirmation per accepted call and one error row per rejected
    call, each with its ``call_id``.  Ids are given here, because a late call
    shifts those of the calls after it.
    """
    schema = StructType([StructField("call_id", LongType()), *OWNED[table].fields])
    decided = _numbered_enrollments(spark, work_dir).select("call_id", "batch", "training_request_id", "notification_id", "code")
    stored = _read_sink(spark, f"{work_dir}/changes/{table}", schema)
    if table == "error_log":
        return assign_ids(stored.join(decided.select("call_id", "batch"), ["call_id", "batch"]).drop("batch"), ["call_id"], "error_log_id")
    if table == "training_requests":
        rows = stored.drop("training_request_id").join(decided, ["call_id", "batch"])
    else:
        dates = _latest_enrollments(_read_sink(spark, f"{work_dir}/decisions", ENROLL_LOG)).select("call_id", "enrollment_date")
        rows = stored.drop("notification_id").join(decided, ["call_id", "batch"]).join(dates, "call_id")
        rows = rows.withColumn("message_text", workflows._confirmation_text("code"))
    return rows.select(*schema.fieldNames())


# ---------------------------------------------------------------- jobs over one extract

def notification_hourly_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return notification_hourly_stream(
        spark, table_location(spark, root, "notification_log"), new_run_dir(spark, "notification_hourly_stream")
    )


def access_denial_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return access_denial_stream(
        spark, table_location(spark, root, "procedure_calls"), root, new_run_dir(spark, "access_denial_stream")
    )


def call_sessions_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return call_sessions_stream(
        spark, table_location(spark, root, "procedure_calls"), new_run_dir(spark, "call_sessions_stream")
    )


def queue_notification_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return queue_notification_stream(
        spark, table_location(spark, root, "expired_certification_queue"), root, new_run_dir(spark, "queue_notification_stream")
    )


def enrollment_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_stream(spark, table_location(spark, root, "procedure_calls"), root, new_run_dir(spark, "enrollment_stream"))

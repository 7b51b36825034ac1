"""Table changes expressed on immutable DataFrames.

Parquet tables are not updated in place: a change produces a new DataFrame
(written later as a new snapshot).  These operators give the usual write
operations that shape — defaults for omitted columns, idempotent inserts,
keyed updates that may set nulls, deletes that respect child references —
plus the change audits computed from a before and an after image.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from certloom.functions import canonical as c
from certloom.sources import schemas

# Column defaults of the owned tables; ``NOW`` stands for the run's timestamp.
NOW = object()
DEFAULTS: dict[str, dict[str, object]] = {
    "training_course": {"is_mandatory": False, "created_date": NOW},
    "training_requests": {"request_status": "Pending", "created_date": NOW},
    "department_training_requirement": {"is_required": True, "created_date": NOW},
    "expired_certification_queue": {"queue_status": "Pending Review", "queued_date": NOW},
    "certification_release_review": {"review_date": NOW},
    "notification_log": {"sent_date": NOW},
    "error_log": {"log_category": "Error", "logged_date": NOW},
}

OWNED: dict[str, StructType] = {
    "training_course": schemas.TRAINING_COURSE,
    "training_requests": schemas.TRAINING_REQUESTS,
    "department_training_requirement": schemas.DEPARTMENT_TRAINING_REQUIREMENT,
    "expired_certification_queue": schemas.EXPIRED_CERTIFICATION_QUEUE,
    "certification_release_review": schemas.CERTIFICATION_RELEASE_REVIEW,
    "notification_log": schemas.NOTIFICATION_LOG,
    "error_log": schemas.ERROR_LOG,
}


def wall_clock(value: dt.datetime) -> Column:
    """``value`` as a timestamp without a zone; a plain literal would move with the session's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def apply_defaults(df: DataFrame, table: str, now: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """Complete new rows of ``table``: omitted columns get their default (or null).

    Only omitted columns are filled; a column the rows carry keeps its values,
    nulls included, so an explicit null is left for the constraint checks.
    Columns named in ``keep`` are carried along in front (e.g. the call that
    caused the row).
    """
    out = [F.col(k) for k in keep]
    for field in OWNED[table].fields:
        if field.name in df.columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        value = wall_clock(now) if default is NOW else F.lit(default)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key is not in ``target`` yet (first per key), and the target with them added."""
    fresh = rows.join(target.select(*keys).distinct(), list(keys), "left_anti").dropDuplicates(list(keys))
    return fresh, target.unionByName(fresh.select(*target.columns))


# Bits of one row of a key filter, and the most such rows (32 MB in all).
FILTER_BITS = 1 << 15
MOST_FILTER_ROWS = 1 << 13


def may_match(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows whose key may be in ``rows`` and others, whose key is not.

    Each key of ``rows`` sets one bit of a small broadcast filter, so that a join with
    ``rows`` need not shuffle all of ``target``. About one row in sixteen passes without
    a match, more when ``rows`` has very many keys.
    """
    parts = min(rows.count() * 16 // FILTER_BITS + 1, MOST_FILTER_ROWS)
    place = F.pmod(F.xxhash64(*keys), F.lit(parts * FILTER_BITS))
    part, bit = F.floor(place / FILTER_BITS), place % FILTER_BITS
    bits = rows.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    found = target.join(F.broadcast(bits), part == F.col("_part"), "left").withColumn("_may", F.coalesce(is_set, F.lit(False)))
    return tuple(found.filter(F.col("_may") == may).select(*target.columns) for may in (True, False))


def update_by_key(target: DataFrame, changes: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` of target rows whose key appears in ``changes``.

    A matched change may set a value to null (unlike ``coalesce``); unmatched
    rows keep theirs.  ``changes`` must hold at most one row per key.
    """
    ch = changes.select(*keys, *[F.col(k).alias(f"_new_{k}") for k in cols]).withColumn("_hit", F.lit(True))
    touched, others = may_match(target, ch, keys)
    joined = touched.join(ch, list(keys), "left")
    updated = joined.select(*[
        F.when(F.col("_hit"), F.col(f"_new_{k}")).otherwise(F.col(k)).alias(k) if k in cols else F.col(k)
        for k in target.columns
    ])
    return updated.unionByName(others)


def delete_restricted(
    target: DataFrame, doomed: DataFrame, key: str, children: Sequence[tuple[DataFrame, str]]
) -> tuple[DataFrame, DataFrame]:
    """Delete target rows whose ``key`` is in ``doomed`` unless a child row refers to them.

    Returns (kept, outcome): the target without the deleted rows (all copies)
    and one row per requested key with outcome 'deleted', 'blocked' or 'not found'.
    """
    ids = doomed.select(key).filter(F.col(key).isNotNull()).distinct()
    # Only the requested keys are de-duplicated, not those of whole tables.
    present = target.select(key).join(ids, key, "left_semi").distinct().withColumn("_found", F.lit(True))
    refs = None
    for child, col in children:
        r = child.select(F.col(col).alias(key))
        refs = r if refs is None else refs.unionByName(r)
    referenced = refs.join(ids, key, "left_semi").distinct().withColumn("_ref", F.lit(True))
    j = ids.join(present, key, "left").join(referenced, key, "left")
    outcome = F.when(F.col("_found").isNull(), "not found").when(F.col("_ref").isNotNull(), "blocked").otherwise(
        "deleted"
    )
    result = j.select(key, outcome.alias("outcome"))
    gone = result.filter(F.col("outcome") == "deleted").select(key)
    return target.join(gone, key, "left_anti"), result


def status_change_message(request_id: Column, old: Column, new: Column, actor: Column) -> Column:
    return F.concat(
        F.lit("TrainingRequestID="), request_id.cast("string"), F.lit(" status changed from ["), old,
        F.lit("] to ["), new, F.lit("] by "), actor,
    )


def audit_status_changes(before: DataFrame, after: DataFrame, actor: str | Column) -> DataFrame:
    """One (training_request_id, message) per request whose status differs between two images."""
    who = actor if isinstance(actor, Column) else F.lit(actor)
    b = before.select("training_request_id", F.col("request_status").alias("_old"))
    a = after.select("training_request_id", F.col("request_status").alias("_new"))
    changed = b.join(a, "training_request_id").filter(~F.col("_old").eqNullSafe(F.col("_new")))
    return changed.select(
        "training_request_id",
        status_change_message(F.col("training_request_id"), F.col("_old"), F.col("_new"), who).alias("message"),
    )


_STEP = {c.PENDING_REVIEW: 0, c.NOTIFIED: 1, c.RESOLVED: 2}


def queue_level(col: str | Column) -> Column:
    """Position of a (canonical) queue status in the Pending Review → Notified → Resolved order."""
    value = c.col_of(col)
    out = None
    for name, lvl in _STEP.items():
        out = F.when(value == name, lvl) if out is None else out.when(value == name, lvl)
    return out


def check_queue_transitions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Queue items whose status skipped a step or moved back between two images: error 50010."""
    b = before.select("queue_id", queue_level(c.queue_status("queue_status")).alias("_from"))
    a = after.select("queue_id", queue_level(c.queue_status("queue_status")).alias("_to"))
    moved = b.join(a, "queue_id")
    ok = F.col("_to").isNotNull() & F.col("_from").isNotNull() & (
        (F.col("_to") == F.col("_from")) | (F.col("_to") == F.col("_from") + 1)
    )
    return moved.filter(~ok).select(
        "queue_id", F.lit(50010).alias("error_number"),
        F.lit("Queue status may only stay or move one step forward.").alias("error_message"),
    )


def latest_entries(df: DataFrame, id_col: str, n: int, per: str | None = None) -> DataFrame:
    """The ``n`` rows with the highest ``id_col`` (per ``per`` when given), ranked from 1.

    Per key this is ``row_number() <= n``, which Spark limits per partition
    before the shuffle; without a key it is a top-k taken per partition first.
    """
    if per is None:
        w = Window.orderBy(F.col(id_col).desc())
        return df.orderBy(F.col(id_col).desc()).limit(n).withColumn("rank", F.row_number().over(w))
    w = Window.partitionBy(per).orderBy(F.col(id_col).desc())
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


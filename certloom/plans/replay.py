"""Serial replay of review calls: one call at a time, each seeing all earlier effects.

The batch review job checks every call against the tables as read.  Here a
call sees what earlier calls did: an item resolved by an earlier call, or a
request whose status an earlier decision changed (a Re-Enroll that expires the
active request frees the pair for a later waiver).  A call's outcome can only
depend on earlier calls about the same (employee, course) pair, so Spark
collects the few calls of each pair in call order and folds them over the pair's
active requests.  Calls that fail the static checks (missing or invalid
arguments, unknown item) are left out of the fold.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.plans.workflows import DECISION_STATUS
from certloom.sources import views
from certloom.sources.tables import Tables

OUTCOME = "call_id bigint, queue_id bigint, review_decision string, error_number int, new_request_status string"


def _replay(state: Column, call: Column) -> Column:
    """The pair's state after one more review call.

    ``resolved`` holds the items settled by earlier calls, ``active`` the pair's
    active requests, ``outcomes`` one row per call so far.
    """
    request = F.array(call.request_id)
    error = F.when(call.was_resolved | F.array_contains(state.resolved, call.queue_id), 51205).when(
        (call.review_decision == "Waived") & F.exists(state.active, lambda r: r != call.request_id), 2601
    )
    applied = error.isNull()
    others = F.array_except(state.active, request)
    active = F.when(applied & call.is_known, F.when(call.review_decision == "Waived", F.concat(others, request)).otherwise(others))
    status = F.create_map(*[F.lit(x) for pair in DECISION_STATUS.items() for x in pair])[call.review_decision]
    outcome = F.struct(
        call.call_id, call.queue_id, call.review_decision, error.cast("int"), F.when(applied, status)
    ).cast(f"struct<{OUTCOME}>")
    return F.struct(
        F.when(applied, F.concat(state.resolved, F.array(call.queue_id))).otherwise(state.resolved).alias("resolved"),
        F.coalesce(active, state.active).alias("active"),
        F.concat(state.outcomes, F.array(outcome)).alias("outcomes"),
    )


def serial_review_replay(t: Mapping[str, DataFrame]) -> DataFrame:
    """Outcome of every review call when the calls run strictly one after another."""
    calls = views.calls(t, "process_certification_review", "EXECUTE", "queue_id", "review_decision", "reviewed_by").select(
        "call_id", "queue_id", F.col("review_decision").alias("raw_decision"),
        c.review_decision("review_decision").alias("review_decision"), "reviewed_by",
    )
    q = views.queue(t).select(
        "queue_id", F.col("training_request_id").alias("item_request_id"),
        F.col("business_employee_id").alias("emp"), F.col("code"), F.col("status").alias("item_status"),
    )
    # A review acts on the request's own employee and course, whatever its item says.
    own = views.requests(t, "business_employee_id").select(
        F.col("training_request_id").alias("item_request_id"), F.col("business_employee_id").alias("own_emp"),
        F.col("code").alias("own_code"),
    )
    q = q.join(own, "item_request_id", "left").withColumn("emp", F.coalesce("own_emp", "emp")).withColumn(
        "code", F.coalesce("own_code", "code")
    )
    j = calls.join(q, "queue_id", "left")
    static = (
        F.when(F.col("queue_id").isNull() | F.col("raw_decision").isNull() | F.col("reviewed_by").isNull(), 51201)
        .when(F.col("review_decision").isNull(), 51202)
        .when(c.blank("reviewed_by"), 51203)
        .when(F.col("item_request_id").isNull(), 51204)
    )
    j = j.withColumn("error_number", static.cast("int"))
    rejected = j.filter(F.col("error_number").isNotNull()).select(
        "call_id", "queue_id", "review_decision", "error_number", F.lit(None).cast("string").alias("new_request_status")
    )
    call = F.struct(
        "call_id", "queue_id", "review_decision", F.col("item_request_id").alias("request_id"),
        F.col("own_emp").isNotNull().alias("is_known"), (F.col("item_status") == c.RESOLVED).alias("was_resolved"),
    )
    live = j.filter(F.col("error_number").isNull()).groupBy("emp", "code").agg(F.sort_array(F.collect_list(call)).alias("calls"))
    active = (
        views.requests(t, "business_employee_id").filter(F.col("status").isin(*c.ACTIVE_STATUSES))
        .groupBy(F.col("business_employee_id").alias("emp"), "code").agg(F.collect_set("training_request_id").alias("active"))
    )
    none = F.array().cast("array<bigint>")
    start = F.struct(
        none.alias("resolved"), F.coalesce("active", none).alias("active"),
        F.array().cast(f"array<struct<{OUTCOME}>>").alias("outcomes"),
    )
    replayed = live.join(active, ["emp", "code"], "left").select(
        F.inline(F.aggregate("calls", start, _replay, lambda state: state.outcomes))
    )
    return rejected.unionByName(replayed)


def serial_review_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return serial_review_replay(Tables(spark, root))

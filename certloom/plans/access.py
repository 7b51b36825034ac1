"""Access audit and call-log analytics.

Grants are judged per (login, object, action): a login's roles come from the
principals table, and the per-login verdicts are joined to the calls on the full
(login, object, action) key.  Keying on all three spreads even the shared desk
login, which makes about a third of all calls, over many join partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.functions import canonical as c
from certloom.operators.ordered import islands
from certloom.operators.scoping import pair_with_all
from certloom.sources import views
from certloom.sources.tables import Tables

ALLOWED, DENIED, NOT_GRANTED = "allowed", "denied", "not granted"
WRITE_ACTIONS = ("INSERT", "UPDATE", "DELETE", "EXECUTE")
SESSION_GAP_MINUTES = 30


def _grant_flags(login_roles: DataFrame, grants: DataFrame, login_col: str) -> DataFrame:
    """(login, object, action) -> has_deny, has_grant over all the login's roles."""
    g = grants.select("role_name", "object_name", "action_name", F.upper(F.trim("effect")).alias("eff"))
    return login_roles.join(g, "role_name").groupBy(login_col, "object_name", "action_name").agg(
        F.bool_or(F.col("eff") == "DENY").alias("has_deny"),
        F.bool_or(F.col("eff") == "GRANT").alias("has_grant"),
    )


def _verdict(is_admin, has_deny, has_grant):
    return (
        F.when(F.coalesce(is_admin, F.lit(False)), ALLOWED)
        .when(F.coalesce(has_deny, F.lit(False)), DENIED)
        .when(F.coalesce(has_grant, F.lit(False)), ALLOWED)
        .otherwise(NOT_GRANTED)
    )


def judged_calls(t: Mapping[str, DataFrame]) -> DataFrame:
    """Calls (one per call id) with their verdict and call time."""
    roles = t["principals"].select(F.lower("login").alias("lk"), "role_name").distinct()
    admins = roles.filter(F.col("role_name").isin(*c.SERVER_ADMIN_ROLES)).select("lk").distinct()
    flags = _grant_flags(roles, views.role_grants(t), "lk")
    calls = views.calls(t, None, None, "called_at", "login", "object_name", "action_name").select(
        "call_id", "called_at", "login", "object_name", "action_name", F.lower("login").alias("lk")
    )
    judged = calls.join(flags, ["lk", "object_name", "action_name"], "left").join(
        admins.withColumn("is_admin", F.lit(True)), "lk", "left"
    )
    return judged.select(
        "call_id", "called_at", "login", "object_name", "action_name",
        _verdict(F.col("is_admin"), F.col("has_deny"), F.col("has_grant")).alias("verdict"),
    )


def access_audit(t: Mapping[str, DataFrame]) -> DataFrame:
    """Label every logged call allowed, denied or not granted under the role grants (report only)."""
    return judged_calls(t).drop("called_at")


def past_roles(t: Mapping[str, DataFrame]) -> DataFrame:
    """Role memberships with the span in which each was held, logins in lower case as ``lk``."""
    return t["role_membership_history"].select(
        F.lower("login").alias("lk"), "role_name", F.lit(False).alias("today"), "valid_from", "valid_to"
    )


def judge_over_time(t: Mapping[str, DataFrame], roles: DataFrame) -> DataFrame:
    """Every call with ``verdict_then``, by the roles held at call time, and ``verdict_today``.

    ``roles`` holds past memberships and, marked ``today``, present ones; both are
    joined to the grants together.  A (login, object, action) keeps the spans in which
    a role denied or granted it, so each call meets one row and looks its own time up
    there, late calls too.
    """

    def held(condition: Column, name: str) -> list[Column]:
        span = F.when(condition & ~F.col("today"), F.struct("valid_from", "valid_to"))
        return [F.bool_or(condition & F.col("today")).alias(f"{name}_today"), F.collect_set(span).alias(f"{name}_spans")]

    effect = F.upper(F.trim("effect"))
    flags = roles.join(views.role_grants(t), "role_name").groupBy("lk", "object_name", "action_name").agg(
        *held(effect == "DENY", "deny"), *held(effect == "GRANT", "grant")
    )
    admins = roles.filter(F.col("role_name").isin(*c.SERVER_ADMIN_ROLES)).groupBy("lk").agg(*held(F.lit(True), "admin"))
    calls = views.calls(t, None, None, "called_at", "login", "object_name", "action_name").withColumn("lk", F.lower("login"))
    judged = calls.join(flags, ["lk", "object_name", "action_name"], "left").join(admins, "lk", "left")

    def then(name: str) -> Column:
        at = F.col("called_at")
        return F.exists(f"{name}_spans", lambda s: (s.valid_from <= at) & (s.valid_to.isNull() | (s.valid_to > at)))

    return judged.select(
        "call_id", "called_at", "login", "object_name", "action_name",
        _verdict(then("admin"), then("deny"), then("grant")).alias("verdict_then"),
        _verdict(F.col("admin_today"), F.col("deny_today"), F.col("grant_today")).alias("verdict_today"),
    )


def access_verdict_drift(t: Mapping[str, DataFrame]) -> DataFrame:
    """Calls judged differently under the roles held at call time and under today's."""
    now = t["principals"].select(F.lower("login").alias("lk"), "role_name", F.lit(True).alias("today"))
    roles = past_roles(t).unionByName(now, allowMissingColumns=True)
    return judge_over_time(t, roles).filter(F.col("verdict_then") != F.col("verdict_today"))


def effective_permissions(t: Mapping[str, DataFrame]) -> DataFrame:
    """For every login, the verdict on every (object, action) that appears in the role grants."""
    principals = t["principals"]
    grants = views.role_grants(t)
    pairs = grants.select("object_name", "action_name").distinct()
    expanded = pair_with_all(principals.select("login").distinct(), pairs)
    roles = principals.select("login", "role_name").distinct()
    flags = _grant_flags(roles, grants, "login")
    admins = roles.filter(F.col("role_name").isin(*c.SERVER_ADMIN_ROLES)).select("login").distinct()
    judged = expanded.join(flags, ["login", "object_name", "action_name"], "left").join(
        admins.withColumn("is_admin", F.lit(True)), "login", "left"
    )
    return judged.select(
        "login", "object_name", "action_name",
        _verdict(F.col("is_admin"), F.col("has_deny"), F.col("has_grant")).alias("verdict"),
    )


def denied_call_summary(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per login, object and verdict: the calls the grants would have refused."""
    audit = judged_calls(t).filter(F.col("verdict").isin(DENIED, NOT_GRANTED))
    return audit.groupBy(
        F.lower("login").alias("login"), "object_name", "verdict"
    ).agg(
        F.count(F.lit(1)).alias("calls"), F.min("called_at").alias("first_call"), F.max("called_at").alias("last_call")
    )


def login_activity_summary(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per login: calls, write calls, first and last call time, distinct objects."""
    calls = views.calls(t, None, None, "login", "action_name", "called_at", "object_name")
    return calls.groupBy(F.lower("login").alias("login")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("action_name").isin(*WRITE_ACTIONS)).alias("writes"),
        F.min("called_at").alias("first_call"),
        F.max("called_at").alias("last_call"),
        F.countDistinct("object_name").alias("distinct_objects"),
    )


def label_sessions(df: DataFrame, group: list[str], start: str, end: str, gap_minutes: int) -> DataFrame:
    """Number the runs of rows (calls, or spans of calls) with no pause above ``gap_minutes`` as ``session``."""
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    return islands(df, group, start, end, lambda m: m + gap, island_col="session")


def call_sessions(t: Mapping[str, DataFrame], gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Group each login's calls into sessions split by more than ``gap_minutes`` of inactivity.

    Sessionisation runs on range buckets of (login, called_at), so the busiest
    login is cut into many tasks instead of one.
    """
    calls = views.calls(t, None, None, "login", "called_at", "object_name").select(
        F.lower("login").alias("login"), "called_at", "object_name"
    )
    labelled = label_sessions(calls, ["login"], "called_at", "called_at", gap_minutes)
    return labelled.groupBy("login", "session").agg(
        F.min("called_at").alias("session_start"),
        F.max("called_at").alias("session_end"),
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("object_name").alias("objects"),
    ).drop("session")


def approx_top_logins(t: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` busiest logins by calls.

    Counting is a partial aggregate per login (map-side combined), and the
    top-k is taken per partition before the final merge, so the result is
    exact at the cost of an approximate one.
    """
    counts = views.calls(t, None, None, "login").groupBy(F.lower("login").alias("login")).agg(F.count(F.lit(1)).alias("calls_estimate"))
    return counts.orderBy(F.col("calls_estimate").desc(), F.col("login")).limit(k)


def approx_daily_active_logins(t: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct logins per call day (HyperLogLog++, ``rsd`` relative error).

    Exact copies of a call do not change a distinct count, so no
    de-duplication shuffle is needed.
    """
    calls = t["procedure_calls"]
    return calls.groupBy(F.to_date("called_at").alias("call_day")).agg(
        F.approx_count_distinct(F.lower("login"), rsd).alias("logins_estimate")
    )


def reviewer_decision_summary(t: Mapping[str, DataFrame]) -> DataFrame:
    """Review calls per reviewer and decision, invalid decisions included."""
    calls = views.calls(t, "process_certification_review", "EXECUTE", "reviewed_by", "review_decision", "queue_id")
    rb = F.col("reviewed_by")
    reviewer = F.when(rb.isNull() | c.blank(rb), "(none)").otherwise(F.lower(F.trim(rb)))
    decision = F.when(F.col("review_decision").isNull(), "(none)").otherwise(
        F.coalesce(c.review_decision("review_decision"), F.lit("invalid"))
    )
    return calls.groupBy(reviewer.alias("reviewer"), decision.alias("review_decision")).agg(
        F.count(F.lit(1)).alias("calls"), F.countDistinct("queue_id").alias("items")
    )


# ---------------------------------------------------------------- jobs over one extract

def access_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return access_audit(Tables(spark, root))


def access_verdict_drift_job(spark: SparkSession, root: str) -> DataFrame:
    return access_verdict_drift(Tables(spark, root))


def effective_permissions_job(spark: SparkSession, root: str) -> DataFrame:
    return effective_permissions(Tables(spark, root))


def denied_call_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return denied_call_summary(Tables(spark, root))


def login_activity_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return login_activity_summary(Tables(spark, root))


def call_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    return call_sessions(Tables(spark, root))


def approx_top_logins_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_logins(Tables(spark, root))


def approx_daily_active_logins_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_logins(Tables(spark, root))


def reviewer_decision_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_decision_summary(Tables(spark, root))

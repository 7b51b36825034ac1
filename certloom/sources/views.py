"""Cleaned views of the landed tables that most reports start from.

Requests, notifications and calls are now and then delivered twice as exact
copies (same id, same values), so those views keep one row per id.  Because
copies are exact, ``distinct()`` does it: a hash aggregate on the whole row
with map-side combining.  (Keeping the first row per id instead needs a
sort-based aggregate over the string columns and is about twice as slow.)
Queue items never repeat, so that view reads the table as it is, and so does
every view of a table that is known to hold no copies (``Tables.unique``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certloom.functions import canonical as c


def _once(t: Mapping[str, DataFrame], name: str, df: DataFrame) -> DataFrame:
    """``df``, read from table ``name``, without copies of rows."""
    return df if name in getattr(t, "unique", ()) else df.distinct()


def requests(t: Mapping[str, DataFrame], *cols: str, cluster_by: str | None = None) -> DataFrame:
    """One row per training request, plus ``code`` (canonical course code) and ``status``.

    With ``cols`` only the id, those columns, the course code and the status
    are kept, and they are selected before the de-duplication: copies are
    exact, so this gives the same rows while the scan reads only what the
    caller needs.  ``cluster_by`` names a column that the caller joins or groups
    on next: rows are then shuffled by it alone, once for both purposes.
    """
    df = t["training_requests"]
    if cols:
        keep = ["training_request_id", "course_code", "request_status"]
        keep += [k for k in cols if k not in keep and k not in ("code", "status")]
        df = df.select(*keep)
    if cluster_by:
        df = df.repartition(cluster_by)
    return (
        _once(t, "training_requests", df)
        .withColumn("code", c.code_key("course_code"))
        .withColumn("status", c.request_status("request_status"))
    )


def courses(t: Mapping[str, DataFrame]) -> DataFrame:
    """The course catalog with ``code`` for matching requests by code."""
    small = t["training_course"]
    return small.withColumn("code", c.code_key("course_code"))


def departments(t: Mapping[str, DataFrame]) -> DataFrame:
    return t["department"]


def requirements(t: Mapping[str, DataFrame], required_only: bool = True) -> DataFrame:
    src = t["department_training_requirement"]
    out = src.withColumn("code", c.code_key("course_code"))
    return out.filter(F.col("is_required")) if required_only else out


def role_grants(t: Mapping[str, DataFrame]) -> DataFrame:
    return t["role_grants"]


def queue(t: Mapping[str, DataFrame]) -> DataFrame:
    """Queue items with ``status`` in canonical spelling and ``code``."""
    return (
        t["expired_certification_queue"]
        .withColumn("status", c.queue_status("queue_status"))
        .withColumn("code", c.code_key("course_code"))
    )


def notifications(t: Mapping[str, DataFrame], *cols: str) -> DataFrame:
    """One row per notification id, plus ``type`` in canonical spelling.

    With ``cols`` only the id, the type and those columns are read.
    """
    df = t["notification_log"]
    if cols:
        df = df.select("notification_id", "notification_type", *[k for k in cols if k not in
                                                                  ("notification_id", "notification_type", "type")])
    return _once(t, "notification_log", df).withColumn("type", c.notification_type("notification_type"))


def calls(
    t: Mapping[str, DataFrame], object_name: str | None = None, action_name: str | None = None, *cols: str
) -> DataFrame:
    """Logged calls, one per call id, optionally of one object and action.

    The object and action filters, and the column selection when ``cols`` are
    given, run before the de-duplication; copies are exact, so this is the
    same result while the filters and the column list reach the Parquet scan.
    """
    df = t["procedure_calls"]
    if object_name is not None:
        df = df.filter(F.col("object_name") == object_name)
    if action_name is not None:
        df = df.filter(F.col("action_name") == action_name)
    if cols:
        df = df.select("call_id", *[k for k in cols if k != "call_id"])
    return df.distinct()


def open_history(t: Mapping[str, DataFrame]) -> DataFrame:
    """Department history rows that are still open (no end date), one per distinct row."""
    return (
        t["employee_department_history"]
        .filter(F.col("end_date").isNull())
        .select("business_entity_id", "department_id", "start_date")
        .dropDuplicates()
    )


def current_employees(t: Mapping[str, DataFrame]) -> DataFrame:
    return t["employee"].filter(F.col("current_flag"))


def current_staff(t: Mapping[str, DataFrame]) -> DataFrame:
    """Open history rows of current employees: (business_entity_id, department_id)."""
    emp = current_employees(t).select("business_entity_id")
    return open_history(t).join(emp, "business_entity_id", "left_semi")

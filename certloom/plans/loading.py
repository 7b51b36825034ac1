"""Load an extract under the rules of its schema and set aside what breaks them.

Requests, queue items, reviews, notifications and log entries are loaded in this
order, so that each table is checked against what was loaded before it. A row that
breaks a rule goes to quarantine, with all its columns and the first rule it breaks.

Each table is written once: loaded rows to ``<folder>/<table>/loaded=true``, refused
ones to ``<folder>/<table>/loaded=false``. ``loaded_tables`` gives other jobs the loaded
rows, which break none of the rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from certloom.functions import canonical as c
from certloom.operators.ordered import spread
from certloom.plans import quality
from certloom.session import new_run_dir
from certloom.sources import schemas
from certloom.sources.tables import Tables

Rules = list[tuple[str, Column]]

SCHEMAS = schemas.LANDED | schemas.LOGS
CHECKED = (
    "training_requests", "expired_certification_queue", "certification_release_review", "notification_log", "error_log",
)


def _read(spark: SparkSession, folder: str, name: str, loaded: bool) -> DataFrame:
    schema = StructType([*SCHEMAS[name], StructField("rule", StringType()), StructField("loaded", BooleanType())])
    return spark.read.schema(schema).parquet(f"{folder}/{name}").filter(F.col("loaded") == loaded).drop("loaded")


def read_loaded(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The loaded rows of table ``name``."""
    return _read(spark, folder, name, True).drop("rule")


def read_quarantine(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The refused rows of table ``name``, all columns kept, and the ``rule`` each one breaks."""
    return _read(spark, folder, name, False)


def loaded_tables(t: Tables, folder: str) -> Tables:
    """``t`` with the loaded rows in place of the tables that were checked."""
    return t.with_frames(**{name: read_loaded(t.spark, folder, name) for name in CHECKED})


def _with_known(df: DataFrame, parent: DataFrame, key: Column, value: Column, flag: str) -> DataFrame:
    """``df`` with ``flag``: true where ``value`` is given and no row of ``parent`` has it as ``key``."""
    keys = parent.select(key.alias(f"_{flag}")).distinct()
    joined = df.join(keys, value == F.col(f"_{flag}"), "left")
    return joined.withColumn(flag, value.isNotNull() & F.col(f"_{flag}").isNull()).drop(f"_{flag}")


def _first_broken(rules: Rules) -> Column:
    return F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in rules])


def _refuse_later(df: DataFrame, rule: str, among: Column, same: list[str], row_id: str) -> DataFrame:
    """Of the rows that broke no rule yet and meet ``among``, refuse all but the first with equal ``same``.

    Rows with a null in ``same`` equal no other.
    """
    competes = reduce(Column.__and__, [F.col(k).isNotNull() for k in same], among & F.col("rule").isNull())
    first = F.min(F.when(competes, F.col(row_id))).over(Window.partitionBy(*same))
    return df.withColumn("_first", first).withColumn(
        "rule", F.when(competes & (F.col(row_id) > F.col("_first")), F.lit(rule)).otherwise(F.col("rule"))
    ).drop("_first")


def _copies_once(t: Mapping[str, DataFrame], name: str, key: str) -> DataFrame:
    """Rows without exact copies, shuffled by the column that the checks join on, once for both."""
    return spread(t[name], key).distinct()


def _check(t: Mapping[str, DataFrame], name: str, requests: DataFrame | None) -> DataFrame:
    """The rows of table ``name`` with the first ``rule`` that each one breaks, null when it breaks none."""
    if name == "error_log":
        return _copies_once(t, name, "error_log_id").withColumn("rule", _first_broken(quality.log_rules()))

    def unknown_employee(df: DataFrame) -> DataFrame:
        key, value = F.col("business_entity_id"), F.col("business_employee_id")
        return _with_known(df, t["employee"], key, value, "employee_unknown")

    def unknown_course(df: DataFrame) -> DataFrame:
        return _with_known(df, t["training_course"], c.code_key("course_code"), F.col("code"), "course_unknown")

    def unknown_request(df: DataFrame) -> DataFrame:
        loaded_id = F.col("training_request_id")
        ids = requests.select(loaded_id.alias("_loaded_id"))
        return _with_known(df, ids, F.col("_loaded_id"), loaded_id, "request_unknown")

    def rule(*flags: str) -> Rules:
        return [(flag, F.col(flag)) for flag in flags]

    if name == "notification_log":
        rows = unknown_employee(_copies_once(t, name, "business_employee_id"))
        return rows.withColumn("rule", _first_broken([*rule("employee_unknown"), *quality.notification_rules()]))
    if name == "certification_release_review":
        rows = unknown_request(_copies_once(t, name, "training_request_id"))
        return rows.withColumn("rule", _first_broken([*rule("request_unknown"), *quality.review_rules()]))
    if name == "expired_certification_queue":
        rows = unknown_request(_copies_once(t, name, "training_request_id")).withColumn("code", c.code_key("course_code"))
        rules = [*rule("request_unknown", "employee_unknown", "course_unknown"), *quality.queue_rules()]
        rows = unknown_course(unknown_employee(rows)).withColumn("rule", _first_broken(rules))
        return _refuse_later(rows, "request_duplicate", F.lit(True), ["training_request_id"], "queue_id")

    rows = unknown_employee(_copies_once(t, name, "business_employee_id")).withColumn("code", c.code_key("course_code"))
    rows = _with_known(
        unknown_course(rows), t["department"].select(F.col("department_id").alias("_known_id")), F.col("_known_id"),
        F.col("department_id"), "department_unknown",
    )
    rules = [*rule("course_unknown", "employee_unknown", "department_unknown"), *quality.request_rules()]
    active = F.coalesce(c.request_status().isin(*c.ACTIVE_STATUSES), F.lit(False))
    return _refuse_later(
        rows.withColumn("rule", _first_broken(rules)), "active_duplicate", active, ["business_employee_id", "code"],
        "training_request_id",
    )


def load_with_quarantine(t: Tables, folder: str | None = None) -> DataFrame:
    """Load the checked tables into ``folder`` and return one row per refused record.

    Courses, employees and departments are taken as they are. A request loses to an
    active one of the same employee and course that was loaded before it, and a queue
    item to one of the same request; rows load in ascending order of their ids.
    """
    folder = (folder or new_run_dir(t.spark, "load_with_quarantine")).rstrip("/")
    refused, requests = [], None
    for name in CHECKED:
        columns = SCHEMAS[name].fieldNames()
        checked = _check(t, name, requests).select(*columns, "rule", F.col("rule").isNull().alias("loaded"))
        checked.write.partitionBy("loaded").parquet(f"{folder}/{name}")
        if name == "training_requests":
            requests = read_loaded(t.spark, folder, name)
        refused.append(read_quarantine(t.spark, folder, name).select(
            F.lit(name).alias("table_name"), F.col(columns[0]).alias("record_id"), "rule"
        ))
    return reduce(DataFrame.unionByName, refused)


# ---------------------------------------------------------------- jobs over one extract

def load_with_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return load_with_quarantine(Tables(spark, root))

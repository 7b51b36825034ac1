"""Ingest a landed extract: enforce declared schemas, write typed copies without exact repeats.

Each table's Parquet footer is checked against its declared schema before any
data is read; a missing, extra or retyped column fails the job.  The typed
copy keeps one row per set of rows equal in every column (null equal to null),
and the job reports rows read and distinct rows per table.  Values are copied
as read; trimming and canonical spellings belong to the reports.

Each copy is range-partitioned on the table's main lookup key (then the other
columns) and sorted within files by that key.  Equal rows meet in one
partition, so the de-duplication needs no second shuffle, and the files carry
tight min/max statistics on the key, so later filters and joins on it skip
row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from certloom.session import new_run_dir
from certloom.sources import schemas
from certloom.sources.tables import table_location

SUMMARY = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_read", LongType(), False),
    StructField("distinct_rows", LongType(), False),
])


# Main lookup key of each table: what later jobs filter or join on most.
SORT_KEYS = {
    "training_requests": "business_employee_id",
    "employee_department_history": "business_entity_id",
    "notification_log": "business_employee_id",
    "procedure_calls": "called_at",
    "expired_certification_queue": "training_request_id",
    "principals": "login",
}


class SchemaMismatch(ValueError):
    """A landed file's columns or types differ from the declared schema."""


def check_schema(spark: SparkSession, root: str, name: str) -> None:
    """Compare the schema in the footer of each of the table's files with the declared one."""
    for file in spark.read.parquet(table_location(spark, root, name)).inputFiles():
        _check_file(spark, file, name)


def _check_file(spark: SparkSession, file: str, name: str) -> None:
    found = spark.read.parquet(file).schema
    want = {f.name: f.dataType for f in schemas.LANDED[name].fields}
    have = {f.name: f.dataType for f in found.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    retyped = sorted(n for n in set(want) & set(have) if want[n] != have[n])
    if missing or extra or retyped:
        raise SchemaMismatch(
            f"{name}: missing {missing}, unexpected {extra}, "
            f"retyped {[(n, have[n].simpleString(), want[n].simpleString()) for n in retyped]}"
        )


def ingest_training_extract(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Check, de-duplicate and copy all twelve tables; return counts per table."""
    rows = []
    for name, declared in schemas.LANDED.items():
        check_schema(spark, root, name)
        df = spark.read.schema(declared).parquet(table_location(spark, root, name))
        target = f"{out_dir.rstrip('/')}/{name}"
        key = SORT_KEYS.get(name, declared.fieldNames()[0])
        order = [key] + [c for c in declared.fieldNames() if c != key]
        n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        copy = df.repartitionByRange(n, *order).distinct().sortWithinPartitions(key)
        copy.write.mode("errorifexists").parquet(target)
        copied = spark.read.schema(declared).parquet(target)
        rows.append((name, df.count(), copied.count()))
    return spark.createDataFrame(rows, SUMMARY)


def ingest_training_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_training_extract(spark, root, new_run_dir(spark, "ingest_training_extract"))

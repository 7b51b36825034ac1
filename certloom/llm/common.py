"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certloom.session import new_run_dir

#: ASCII white space as the operators understand it: blank, tab to carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"
SPACE = r"[\x20\x09-\x0D]"

#: Byte table that lower-cases A-Z and turns every ASCII byte that is neither a
#: letter nor a digit into a blank. Bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower()
)


#: Bytes of a long text that are worked on at a time.
PIECE_BYTES = 1 << 20


def text_pieces(text: bytes, size: int = PIECE_BYTES, within_words: bool = False) -> Iterator[bytes]:
    """Cut a text after blanks into pieces of about ``size`` bytes, so that long texts need little memory.

    A piece without a blank grows to the next one, or is cut anywhere ``within_words``.
    """
    start = 0
    while start < len(text):
        end = len(text)
        if start + size < end:
            end = text.rfind(b" ", start, start + size) + 1
            if not end:
                end = start + size if within_words else text.find(b" ", start + size) + 1 or len(text)
        yield text[start:end]
        start = end


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read back.

    The written copy cuts the lineage and survives lost executors. Its folder is
    removed when the Spark application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def hash_share(*cols: Column) -> Column:
    """A number in [0, 1) that depends on the columns' values alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def sample_by_class(df: DataFrame, label: str, keys: Sequence[str], per_class: int) -> DataFrame:
    """About ``per_class`` rows of every value of ``label``, chosen by a hash of ``keys``.

    Only the row count of each class comes to the driver, so the number of
    classes must be small. Rows without a label are left out.
    """
    counts = {r[0]: r[1] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & (hash_share(*map(F.col, keys)) < per_class / n))
    return df.where(chosen)

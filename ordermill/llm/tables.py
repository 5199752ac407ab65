"""Small helpers shared by the operators on text corpora."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ordermill.plans import workspace

#: Cells that a group of rows is dealt over when its rows are numbered.
CELLS = 256

#: Bytes that a broadcast table may take in memory, and those that each row takes besides its values.
MODEST, ROW = 96 << 20, 32

#: Keys with most rows, which joins serve by broadcast.
HOT_KEYS = 1000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    steps that use the table twice see the same rows.
    """
    path = f"{workspace.run_folder(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_modest(table: DataFrame) -> bool:
    """Whether ``table`` takes at most ``MODEST`` bytes in memory: counted rows, with the measured length of texts."""
    texts = [F.octet_length(f.name) for f in table.schema if f.dataType.typeName() in ("string", "binary")]
    row = F.lit(ROW + 8 * len(table.columns)).cast("long")
    for length in texts:
        row = row + F.coalesce(length, F.lit(0))
    return (table.agg(F.sum(row)).collect()[0][0] or 0) <= MODEST


def modest(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast if it is modest. Otherwise Spark joins it by a shuffle, with the same result."""
    return F.broadcast(table) if is_modest(table) else table


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """``batches`` in slices of ``rows``, so that a task holds what it makes of a few texts only."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def ascii_words(text: str | Column) -> Column:
    """Words of a text: A-Z lower-cased, then runs of digits, a-z and non-ASCII characters."""
    lowered = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def numbered(df: DataFrame, group: str, order: list[str], number: str) -> DataFrame:
    """``df`` with ``number``: a gapless number from 0 for the rows of each ``group``.

    No task gets a whole group. Rows are dealt over ``CELLS`` cells a group by a
    hash of the ``order`` columns and ordered inside their cell; the cells' row
    counts, summed up, give each cell its first number. The order among rows
    that agree in all ``order`` columns is arbitrary.
    """
    cell = Window.partitionBy(group, "_cell")
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(CELLS)).cast("int"))
    firsts = (
        dealt.groupBy(group, "_cell").agg(F.count("*").alias("_n"))
        .withColumn("_first", F.sum("_n").over(Window.partitionBy(group).orderBy("_cell")) - F.col("_n"))
        .select(F.col(group).alias("_group"), F.col("_cell").alias("_of"), "_first")
    )
    inside = dealt.withColumn("_at", F.row_number().over(cell.orderBy(*order)) - 1)
    return (
        inside.join(firsts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of")))
        .withColumn(number, F.col("_first") + F.col("_at"))
        .drop("_cell", "_group", "_of", "_first", "_at")
    )


def hot_join(rows: DataFrame, key: str, table: DataFrame, often: str | None = None) -> DataFrame:
    """``rows`` left-joined to ``table``, which has one row per ``key``, however uneven the keys are.

    The ``HOT_KEYS`` keys with most rows are served from a broadcast of that many
    table rows, and their rows are dealt evenly over the join that serves the
    rest; so no task gets more than 1 / HOT_KEYS of the rows for one key.
    ``often`` names a column of ``table`` with the keys' row counts, if it has one.
    """
    values = [c for c in table.columns if c != key]
    counts = table.select(key, F.col(often).alias("_n")) if often else rows.groupBy(key).agg(F.count("*").alias("_n"))
    top = counts.where(F.col(key).isNotNull()).orderBy(F.desc("_n"), key).limit(HOT_KEYS).select(F.col(key).alias("_key"))
    held = F.struct(*values)
    hot = table.join(F.broadcast(top), F.col(key) == F.col("_key")).select("_key", held.alias("_hot"))
    rest = table.select(F.col(key).alias("_of"), held.alias("_cold"))
    dealt = F.when(F.col("_key").isNotNull() | F.col(key).isNull(), F.xxhash64(*rows.columns)).otherwise(F.lit(0))
    found = F.coalesce("_hot", "_cold")
    return (
        rows.join(F.broadcast(hot), F.col(key) == F.col("_key"), "left").withColumn("_dealt", dealt)
        .join(rest.withColumn("_none", F.lit(0).cast("long")), (F.col(key) == F.col("_of")) & (F.col("_dealt") == F.col("_none")), "left")
        .select(*rows.columns, *[found[c].alias(c) for c in values])
    )

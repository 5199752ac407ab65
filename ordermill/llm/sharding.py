"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``POINTS`` points. Each shard holds virtual nodes on it, a row
starts at the point of its text's hash and goes clockwise to the first shard
with room. A shard has room for its share of the rows and no more, so row
counts differ by one at most, and only rows that overflow leave the shard that
the plain ring would give them. Equal texts start at the same point and stay
together unless their shard is full.

Rows overflow in rounds. In round ``j`` what is left at each point asks the
``j``-th nearest shard clockwise, which admits points in ring order until it is
full. A row that every shard turned away would mean that all are full, yet room
and rows are equal in number; so as many rounds as shards place every row. The
rounds work on row counts per point, never on rows: their size is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ordermill.llm.tables import numbered, stored

POINTS = 4096
VIRTUAL_NODES = 64


def ring(spark: SparkSession, shards: int, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``point`` and ``prefer``, the shards in the order met clockwise from that point."""
    nodes = spark.range(shards * virtual_nodes).select(
        (F.col("id") % shards).cast("int").alias("shard"),
        F.pmod(F.xxhash64(F.lit("node"), F.col("id") % shards, F.floor(F.col("id") / shards)), F.lit(POINTS)).alias("point"),
    ).distinct().withColumn("node", F.col("point"))
    every = spark.range(POINTS * shards).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("point"))
    ahead = Window.partitionBy("shard").orderBy("point").rowsBetween(0, Window.unboundedFollowing)
    around = F.min("node").over(Window.partitionBy("shard")) + POINTS
    return (
        every.join(nodes, ["shard", "point"], "left")
        .withColumn("away", F.coalesce(F.first("node", ignorenulls=True).over(ahead), around) - F.col("point"))
        .groupBy("point")
        .agg(F.sort_array(F.collect_list(F.struct("away", "shard"))).getField("shard").alias("prefer"))
    )


def _places(spark: SparkSession, counts: DataFrame, shards: int, virtual_nodes: int) -> DataFrame:
    """Which of a point's rows go where: rows ``lo`` to ``hi`` of ``point`` take
    the places from ``first`` on in ``shard``. At most POINTS * shards rows."""
    whole = Window.partitionBy()
    state = (
        ring(spark, shards, virtual_nodes).join(counts, "point", "left")
        .withColumn("left", F.coalesce("n", F.lit(0)))
        .withColumn("total", F.sum("left").over(whole))
    )
    share = [F.floor(F.col("total") / shards) + (F.col("total") % shards > s).cast("long") for s in range(shards)]
    state = state.select("point", "prefer", "left", F.array(*share).alias("room"), F.lit(0).cast("long").alias("lo"))
    state = state.withColumn("used", F.transform("room", lambda _: F.lit(0).cast("long")))
    moves = []
    for j in range(shards):
        target = F.col("prefer")[j]
        asked_before = F.sum("left").over(Window.partitionBy("target").orderBy("point")) - F.col("left")
        state = state.withColumn("target", target).withColumn("before", asked_before)
        free = F.get("room", F.col("target")) - F.get("used", F.col("target")) - F.col("before")
        state = state.withColumn("take", F.greatest(F.lit(0), F.least("left", free)))
        state = state.withColumn(f"move{j}", F.struct(
            F.col("target").alias("shard"), F.col("lo"), (F.col("lo") + F.col("take")).alias("hi"),
            (F.get("used", F.col("target")) + F.col("before")).alias("first")))
        moves.append(f"move{j}")
        taken = F.array(*[F.coalesce(F.sum(F.when(F.col("target") == s, F.col("take"))).over(whole), F.lit(0))
                          for s in range(shards)])
        state = state.withColumn("taken", taken).select(
            "point", "prefer", "room", *moves,
            (F.col("left") - F.col("take")).alias("left"), (F.col("lo") + F.col("take")).alias("lo"),
            F.zip_with("used", "taken", lambda a, b: a + b).alias("used"))
    return state.select("point", F.inline(F.array(*moves))).where("hi > lo")


def shard_rows(docs: DataFrame, shards: int = 8, virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1, ``text_crc32`` their CRC-32 and
    ``slot`` the row's gapless place in its shard, from 0. A null text counts as
    empty. Repeated rows and null ids are placed like any other; which of fully
    equal rows gets which place is arbitrary. Other columns are not kept.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(spark, docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(POINTS)).alias("point")), "sharding")
    places = _places(spark, rows.groupBy("point").agg(F.count("*").alias("n")), shards, virtual_nodes)
    at = numbered(rows, "point", ["text_crc32", "size", "doc_id"], "at")
    places = places.withColumnRenamed("point", "of_point")
    inside = (F.col("point") == F.col("of_point")) & (F.col("at") >= F.col("lo")) & (F.col("at") < F.col("hi"))
    return at.join(F.broadcast(places), inside).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("at") - F.col("lo")).alias("slot"))

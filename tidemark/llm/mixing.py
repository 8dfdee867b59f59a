"""Mixing sources to target weights by proportionate fair scheduling.

Each source delivers its documents in blocks, and every slot of the mix takes one block.
A block is released, and must be placed, within the slots that its source's weight sets
for it.  Giving each slot to the released block with the earliest deadline meets all of
them, so no source is ever a whole block away from its share of a prefix.  Weights are
whole numbers of blocks in a cycle; after a cycle every source has exactly its share, and
the same slots come again.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction
from math import gcd, isqrt, lcm

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16
# Slots of a cycle, about, at most.  Weights that need a longer one are rounded to whole blocks of this.
CYCLE_SLOTS = 1 << 20
# Sources with a weight of their own; all smaller ones are mixed as one source.
OWN_SOURCES = 10_000
# Documents of a source that are numbered in one group, about.
GROUP_ROWS = 20_000


def cycle_blocks(weights: Mapping[int, float]) -> dict[int, int]:
    """Blocks of each source in a cycle, in the proportions of the weights as they are written."""
    exact = {name: Fraction(str(weight)) for name, weight in weights.items()}
    unit = lcm(*(weight.denominator for weight in exact.values()))
    blocks = {name: int(weight * unit) for name, weight in exact.items()}
    shared = gcd(*blocks.values())
    total = sum(blocks.values())
    if total // shared > CYCLE_SLOTS:
        return {name: max(1, round(Fraction(count * CYCLE_SLOTS, total))) for name, count in blocks.items()}
    return {name: count // shared for name, count in blocks.items()}


def cycle_slots(blocks: Mapping[int, int]) -> dict[int, np.ndarray]:
    """The slot of every block of a cycle, by source, earliest deadline first.

    With ``n`` of ``total`` blocks, block ``j`` is released at ``floor(j * total / n)`` and
    due by ``ceil((j + 1) * total / n)``.
    """
    total = sum(blocks.values())
    slots = {name: np.zeros(count, np.int64) for name, count in blocks.items()}
    waiting = [(0, name, 0) for name in blocks]
    heapq.heapify(waiting)
    released: list[tuple[int, int, int]] = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, name, block = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(block + 1) * total // blocks[name]), name, block))
        _, name, block = heapq.heappop(released)
        slots[name][block] = slot
        if block + 1 < blocks[name]:
            heapq.heappush(waiting, ((block + 1) * total // blocks[name], name, block + 1))
    return slots


def tempered_weight(size: int) -> int:
    """A weight between equal shares and shares by size: the whole square root of the size."""
    return isqrt(size)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, source: str = "source",
                key: str = "doc_id", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Order all documents so that every prefix follows the target weights.

    Adds ``slot`` (of the block in the mix) and ``place`` (within its source), and sorts
    by them; existing columns of these names are replaced.  Each row appears exactly
    once.  When a source runs out, its slots stay empty and the others keep their
    proportions.  Without ``weights``, sources weigh as the square root of their size; a
    source that is missing from ``weights`` gets the smallest weight given.  Weights are
    above zero.  Rows without a source form a source of their own.  Beyond the
    ``OWN_SOURCES`` largest, all other sources are mixed as one that has their joint weight.
    Within a source, documents keep the order of ``key``'s hash, so neighbours in the table
    are spread.
    """
    spark = docs.sparkSession
    docs = docs.drop("slot", "place")
    if weights and min(weights.values()) <= 0:
        raise ValueError("weights must be above zero")
    origin = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sizes = docs.groupBy(origin.alias("_origin")).count()
    largest = sizes.orderBy(F.desc("count"), "_origin").limit(OWN_SOURCES).collect()
    if not largest:
        return docs.withColumn("slot", F.lit(0).cast("long")).withColumn("place", F.lit(0).cast("long"))
    least = min(weights.values()) if weights else None
    shares = {lane: weights.get(row["_origin"], least) if weights else tempered_weight(row["count"])
              for lane, row in enumerate(largest)}
    lanes = F.broadcast(spark.createDataFrame(
        [(row["_origin"], lane) for lane, row in enumerate(largest)], "_origin string, _lane int"))
    rows = sum(row["count"] for row in largest)
    if len(largest) == OWN_SOURCES:
        rest = sizes.join(lanes, "_origin", "left_anti").agg(
            F.count("*").alias("sources"), F.sum("count").alias("rows"),
            F.sum(F.floor(F.sqrt("count"))).alias("weight")).first()
        if rest["sources"]:
            shares[OWN_SOURCES] = rest["sources"] * least if weights else rest["weight"]
            rows += rest["rows"]
    blocks = cycle_blocks(shares)
    slots = cycle_slots(blocks)

    groups = max(64, -(-rows // GROUP_ROWS))
    group = F.pmod(F.shiftright(F.xxhash64(key), 20), F.lit(groups))
    grouped = (docs.withColumn("_origin", origin).join(lanes, "_origin", "left")
               .withColumn("_lane", F.coalesce("_lane", F.lit(OWN_SOURCES))).withColumn("_group", group))
    # One row per source and group: how many documents of the source lie in earlier groups.
    before = Window.partitionBy("_lane").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("_lane", "_group").count().select(
        "_lane", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_lane", "_group").orderBy(F.xxhash64(key), key)
    numbered = grouped.withColumn("_row", F.row_number().over(inside)).join(starts, ["_lane", "_group"])
    placed = numbered.withColumn("place", F.col("_start") + F.col("_row") - 1).withColumn(
        "_block", F.floor(F.col("place") / block_rows))

    # The slots of all sources one after the other, and where those of each source begin.
    begins = np.cumsum([0, *blocks.values()])
    cycle = int(begins[-1])
    begin = spark.createDataFrame([(lane, int(first), count) for first, (lane, count) in zip(begins, blocks.items())],
                                  "_lane int, _begin long, _blocks long")
    table = spark.createDataFrame(pd.DataFrame({"_turn": np.arange(cycle), "_slot": np.concatenate(list(slots.values()))}))
    slotted = (placed.join(F.broadcast(begin), "_lane")
               .withColumn("_turn", F.col("_begin") + F.col("_block") % F.col("_blocks"))
               .join(F.broadcast(table), "_turn")
               .withColumn("slot", F.expr("_block div _blocks") * cycle + F.col("_slot")))
    return slotted.select(*docs.columns, "slot", "place").orderBy("slot", "place")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of ``documents`` in mixed order."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Even, stable placement of documents on shards through a permutation-filled lookup table.

The table has a prime number of slots. Every shard prefers the slots in an order of its own, and
the shards take turns, each claiming the free slot it likes best, until the table is full. So
shards differ by at most one slot, and adding or removing a shard moves few others. A document's
hash names its slot; the table has a fixed size and is broadcast, which makes placement one lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pkgweave.llm.texts import table

SHARDS = 32
SLOTS = 2053


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard``: the filled table, one row per slot; ``slots`` must be a prime number.

    A shard's preference for a slot is a permutation, ``(a * slot + b) mod slots``, with a and b
    from hashes of its name.
    """
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots or slots > 10_000:
        raise ValueError("shard names must differ, and there must be 1 to slots of them, with at most 10,000 slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    names = F.array(*map(F.lit, shards))
    orders = F.transform(names, lambda s: F.struct(
        (F.pmod(F.xxhash64(F.lit("step"), s), F.lit(slots - 1)) + 1).alias("a"),
        F.pmod(F.xxhash64(F.lit("first"), s), F.lit(slots)).alias("b")))
    start = F.struct(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")).alias("free"),
                     F.expr("cast(array() as array<bigint>)").alias("claimed"))

    def claim(state, turn):
        order = F.element_at("orders", (turn % len(shards) + 1).cast("int"))
        # The smallest of rank * slots + slot is the best free slot.
        best = F.array_min(F.transform(state["free"], lambda s: (order["a"] * s + order["b"]) % slots * slots + s)) % slots
        return F.struct(F.array_remove(state["free"], best).alias("free"),
                        F.concat(state["claimed"], F.array(best)).alias("claimed"))

    filled = F.aggregate(F.sequence(F.lit(0), F.lit(slots - 1)), start, claim, lambda state: state["claimed"])
    return (spark.range(1).select(orders.alias("orders"), names.alias("names"))
            .select("names", F.posexplode(filled).alias("turn", "slot"))
            .select("slot", F.element_at("names", F.col("turn") % len(shards) + 1).alias("shard")))


def assign(docs: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` plus ``shard``, chosen by the hash of ``key``.

    Rows with equal keys, null included, share a shard, so the key should tell rows apart: a
    column with few values would fill few shards. A column named ``shard`` is replaced.
    """
    found = lookup_table(docs.sparkSession, shards, slots)
    places = F.broadcast(found.select(F.col("slot").alias("_slot"), F.col("shard").alias("_shard")))
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots))
    return docs.join(places, slot == F.col("_slot")).withColumn("shard", F.col("_shard")).drop("_slot", "_shard")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the shard that each belongs to."""
    return assign(table(spark, folder, "documents"), "doc_id", [f"shard-{i:02d}" for i in range(SHARDS)])

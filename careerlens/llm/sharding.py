"""Put documents into a fixed number of shards of nearly equal size.

Documents with equal texts form a group that stays in one shard.  Groups are
packed by best-fit decreasing: sorted by size, each enters the bin with the
tightest remaining room, found in an ordered list of rooms, and the bins'
capacity is the smallest with which the given number of shards suffices.

The packing runs over a bounded number of items whatever the corpus: a group
of at least ``1 / (FINENESS * shards)`` of all bytes is an item of its own, and
there can be no more than ``FINENESS * shards`` of those; smaller groups join
one of as many bundles by a hash of their text.  Only a group that no shard
could hold is cut, into as few pieces as fit.

A null text counts as empty.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlens.llm.tables import load_documents, staged

#: Items per shard that the packing handles.
FINENESS = 256
#: Runs of documents per shard that are numbered apart.
SLOT_RUNS = 64


def best_fit_decreasing(sizes: list[int], capacity: int, bins: int) -> list[int] | None:
    """The bin of each item, or None if ``bins`` of ``capacity`` don't suffice.

    ``sizes`` descend.  Rooms are kept in order, so the tightest is found by
    bisection; of equal rooms the lowest bin is taken.
    """
    rooms = [(capacity, b) for b in range(bins)]
    placed = []
    for size in sizes:
        at = bisect_left(rooms, (size, -1))
        if at == len(rooms):
            return None
        room, chosen = rooms.pop(at)
        insort(rooms, (room - size, chosen))
        placed.append(chosen)
    return placed


def pack(sizes: list[int], bins: int) -> list[int]:
    """Best-fit decreasing into ``bins`` of the smallest capacity that works."""
    low, high = max(-(-sum(sizes) // bins), max(sizes, default=0)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(sizes, middle, bins) is None:
            low = middle + 1
        else:
            high = middle
    return best_fit_decreasing(sizes, high, bins) or []


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and
    ``grown_shard`` per document.

    ``size`` is the text's UTF-8 bytes plus one.  The law is ``bytes``: shards
    are nearly equal in size.  ``slot`` numbers a shard's documents from 0
    without gaps.  ``grown_shard`` is null, as this law does not foresee more shards.
    """
    text = F.coalesce("text", F.lit(""))
    sized = staged(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.md5(text).alias("digest")), "document-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    least = max(1, total // (FINENESS * shards))
    shard_room = max(1, total // shards)
    groups = sized.groupBy("digest").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("copies"))
    # A group over a shard's room is cut into equal pieces of half a shard or less.
    large = groups.filter(F.col("bytes") >= least).select(
        "digest", F.when(F.col("bytes") > shard_room, F.ceil(2 * F.col("bytes") / shard_room)).otherwise(1)
        .cast("int").alias("pieces"))
    bundle = F.pmod(F.crc32("digest"), F.lit(FINENESS * shards)).cast("string")
    piece = F.pmod(F.xxhash64("doc_id"), "pieces").cast("string")
    items = sized.join(large, "digest", "left").withColumn(
        "item", F.when(F.col("pieces").isNull(), bundle).otherwise(F.concat_ws("/", "digest", piece)))
    # At most three items per FINENESS * shards: bundles, large groups and their pieces.
    sums = items.groupBy("item").agg(F.sum("size").alias("bytes")).collect()
    sums.sort(key=lambda r: (-r.bytes, r.item))
    placed = docs.sparkSession.createDataFrame(
        list(zip([r.item for r in sums], pack([r.bytes for r in sums], shards))), "item string, shard int")
    sharded = items.join(F.broadcast(placed), "item").withColumn("run", F.pmod(F.hash("doc_id"), F.lit(SLOT_RUNS)))
    runs = sharded.groupBy("shard", "run").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "digest")) - 1
    return sharded.withColumn("within", within).join(F.broadcast(runs), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("before") + F.col("within")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every stored document."""
    return shard_documents(load_documents(spark, tables_dir))

"""Documents in shards of nearly equal size, with equal texts kept together.

Groups of equal texts stand in the order of their first document, and each shard takes
a run of neighbouring groups. The runs are chosen so that the largest shard is as small
as any choice of runs allows: a binary search finds the smallest capacity with which
filling one shard after the other needs no more shards than there are.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platelens.session import materialize, new_run_dir

#: Group ends that the capacity search looks at in one round.
BLOCKS = 32_768

#: A group with more than this part of all documents is joined by broadcast; there are fewer than 1000 such groups.
LARGE_SHARE = 1 / 1000

_KEY = ["size", "text_crc32", "text_hash"]


def reach(ends: np.ndarray, inside: np.ndarray, capacity: int, shards: int, surely: bool) -> list[int]:
    """Where shards of a capacity end if each takes as many groups as fit.

    ``ends`` holds the known group ends from 0 on; ``inside`` tells for each whether unknown
    ones follow before the next. With ``surely``, shards end at known ends only;
    otherwise wherever a group could end.
    """
    at = [0]
    for _ in range(shards):
        full = at[-1] + capacity
        i = int(np.searchsorted(ends, full, "right")) - 1
        at.append(max(at[-1], full if inside[i] and not surely else int(ends[i])))
    return at[1:]


def smallest_capacity(groups: DataFrame, total: int, shards: int, blocks: int = BLOCKS) -> list[int]:
    """The ends of the shards whose capacity is the smallest feasible one.

    ``groups`` has the running total of the sizes as ``end``. The driver sees the first and the last
    end of each of ``blocks`` stretches. These give a lower and an upper bound of the
    capacity, and while the bounds differ, finer stretches are read around the places where
    shards can end.
    """
    ends, inside = np.array([0, total]), np.array([total > 1, False])
    ranges, width = [(0, total)], max(1, total // blocks)
    while True:
        block = F.coalesce(*[F.when(F.col("end").between(a + 1, b), F.floor((F.col("end") - a - 1) / width) + (a + i))
                             for i, (a, b) in enumerate(ranges)])  # ranges are apart, so blocks of two ranges differ
        found = groups.select(block.alias("block"), "end").where("block is not null").groupBy("block") \
            .agg(F.min("end").alias("a"), F.max("end").alias("b"), F.count("*").alias("n")).toPandas()
        renewed = np.zeros(len(ends), bool)
        for a, b in ranges:
            renewed |= (ends >= a) & (ends < b)
        unknown = {int(e) for e in ends[inside & ~renewed]} | {int(a) for a in found["a"][found["n"] > 2]}
        ends = np.unique(np.concatenate([ends, found["a"], found["b"]]).astype(np.int64))
        inside = np.isin(ends, [*unknown])

        def least(surely: bool) -> int:
            low, high = 0, total
            while high - low > 1:
                middle = (low + high) // 2
                if reach(ends, inside, middle, shards, surely)[-1] >= total:
                    high = middle
                else:
                    low = middle
            return high

        possible, sure = least(False), least(True)
        if possible == sure:
            return reach(ends, inside, sure, shards, True)
        ranges = []
        for a, b in zip(reach(ends, inside, possible, shards, True), reach(ends, inside, sure, shards, False)):
            a = int(ends[np.searchsorted(ends, min(a, total), "right") - 1])
            b = int(ends[min(np.searchsorted(ends, min(b, total)), len(ends) - 1)])
            if ranges and a <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], max(b, ranges[-1][1]))
            elif b > a:
                ranges.append((a, b))
        width = max(1, min(width // 2, sum(b - a for a, b in ranges) // blocks))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to a shard.

    Returns the document id, ``size`` (bytes of the text plus 1), ``text_crc32``, ``shard`` (from 0) and ``slot``,
    the document's place in its shard, in the order of ids from 0 without gaps. A null text counts as an
    empty one. Texts are equal if their size and two checksums are. A group of equal texts
    that alone exceeds a fair share gets a shard of its own, one of the last, and the
    others are shared out over the remaining ones. With fewer groups than shards, shards stay
    empty. Rows without an id come first; repeated ids are separate documents. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    keep = lambda df: materialize(df, new_run_dir(spark, "shards"))
    text = F.coalesce(docs[text_col], F.lit(""))
    facts = keep(docs.select(docs[id_col].alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                             F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash")))
    facts = keep(facts.repartitionByRange("id").withColumn("part", F.spark_partition_id()))
    groups = keep(facts.groupBy(*_KEY).agg(F.min(F.struct("part", "id")).alias("first"), F.sum("size").alias("bytes"),
                                           F.count("*").alias("n")).select(*_KEY, "first.*", "bytes", "n"))

    rest, n_docs = groups.agg(F.sum("bytes"), F.sum("n")).first()
    free, alone = shards, []
    for row in groups.orderBy(F.desc("bytes"), *_KEY).limit(shards).collect():
        if free > 1 and row["bytes"] * free > rest:
            alone.append([row[c] for c in _KEY])
            rest, free = rest - row["bytes"], free - 1
    own = F.lit(None).cast("int")
    for i, key in enumerate(alone):
        own = F.when(reduce(and_, (F.col(c) == value for c, value in zip(_KEY, key))), F.lit(shards - 1 - i)).otherwise(own)
    groups = groups.withColumn("own", own)

    shared = groups.where("own is null")
    before = shared.groupBy("part").agg(F.sum("bytes").alias("bytes")).select(  # a row per partition
        "part", (F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes")).alias("before"))
    running = F.sum("bytes").over(Window.partitionBy("part").orderBy("id", *_KEY).rowsBetween(Window.unboundedPreceding, 0))
    placed = keep(shared.withColumn("running", running).join(F.broadcast(before), "part")
                  .select(*_KEY, "n", (F.col("running") + F.col("before")).alias("end")))
    cuts = smallest_capacity(placed, rest, free)[:-1] if rest else []
    shard = sum(((F.col("end") > cut).cast("int") for cut in cuts), F.lit(0))
    homes = placed.select(*_KEY, "n", shard.alias("shard")).unionAll(
        groups.where("own is not null").select(*_KEY, "n", F.col("own").alias("shard")))

    large = F.broadcast(homes.where(F.col("n") > (n_docs or 0) * LARGE_SHARE).drop("n"))
    small = homes.where(F.col("n") <= (n_docs or 0) * LARGE_SHARE).drop("n")
    found = keep(facts.join(large, _KEY).unionByName(facts.join(large, _KEY, "left_anti").join(small, _KEY)))

    earlier = found.groupBy("shard", "part").count().select(
        "shard", "part", (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", *_KEY))
    return found.withColumn("place", place).join(earlier, ["shard", "part"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        (F.col("earlier") + F.col("place") - 1).alias("slot"))

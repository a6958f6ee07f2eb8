"""Ordered unit chains without a per-member replay.

A completion advances a content item only when its unit is exactly one
above the current unit, so the current unit over a member's log is a chain
of first occurrences: the first ``cur+1`` after the start, then the first
``cur+2`` after that, and so on. That chain never has more links than the
item has units, which is what lets it run in parallel:

1. Entries are cut into chunks of bounded size: (member, content, seq
   range), with seq ranges taken from approximate quantiles of seq. A very
   active member is spread over many chunks instead of one task.
2. For every chunk, the transition from each possible start unit
   (0 .. total, plus "beyond the total") to its end unit is composed with a
   higher-order ``aggregate`` inside the JVM.
3. Per member and content, the chunk transitions (at most one per seq
   range) are folded in seq order from the stored unit, giving each chunk's
   start unit.
4. Each chunk is walked once from its start, recording the seqs that
   advanced (at most ``total`` of them); every entry then reads its
   "unit before" as start + number of advances before it.

Entries may also be probes (``probe`` true): they read the unit at their
time without changing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.operators.ordered import range_bucket

# Upper bound on the entries of one chunk.
CHUNK_ROWS = 200_000

KEYS = ["user_id", "content_key"]


def run_chains(entries: DataFrame, starts: DataFrame) -> DataFrame:
    """Unit before each entry.

    ``entries``: user_id, content_key, seq, u (int, 1..total for
    completions), total (int), probe (boolean).
    ``starts``: user_id, content_key, cur0 (int >= 0): the stored unit; keys
    without a row start from 0.

    Returns entries with ``before`` (int): the unit just before the entry,
    where any unit above the total is reported as total + 1.
    """
    bucket, n_chunks = range_bucket(entries, "seq", CHUNK_ROWS)
    e = entries.withColumn("bucket", bucket)
    s = starts.select(*KEYS, "cur0")
    chunk = (e.groupBy(*KEYS, "bucket")
             .agg(F.array_sort(F.collect_list(F.struct("seq", "u", "probe"))).alias("evs"),
                  F.max("total").alias("total")))
    chunk = (chunk.join(s, KEYS, "left")
             .withColumn("d0", F.least(F.coalesce("cur0", F.lit(0)), F.col("total") + 1)))
    if n_chunks == 1:
        chunk = chunk.withColumn("start", F.col("d0"))
    else:
        # Transition of the chunk from every start unit 0 .. total+1.
        step = F.aggregate(
            "evs", F.sequence(F.lit(0), F.col("total") + 1),
            lambda acc, x: F.when(x["probe"], acc).otherwise(
                F.transform(acc, lambda c: F.when(x["u"] == c + 1, x["u"]).otherwise(c))))
        maps = chunk.select(*KEYS, "bucket", "d0", step.alias("m"))
        folded = (maps.groupBy(*KEYS)
                  .agg(F.first("d0").alias("d0"),
                       F.array_sort(F.collect_list(F.struct("bucket", "m"))).alias("ms")))
        walk = F.aggregate(
            "ms",
            F.struct(F.col("d0").alias("cur"),
                     F.array().cast("array<struct<bucket:int,start:int>>").alias("out")),
            lambda acc, x: F.struct(
                F.element_at(x["m"], acc["cur"] + 1).alias("cur"),
                F.array_append(acc["out"], F.struct(x["bucket"].cast("int").alias("bucket"),
                                                    acc["cur"].cast("int").alias("start"))).alias("out")))
        starts_per_chunk = (folded.select(*KEYS, F.explode(walk["out"]).alias("o"))
                            .select(*KEYS, F.col("o.bucket").alias("bucket"), F.col("o.start").alias("start")))
        chunk = chunk.join(starts_per_chunk, KEYS + ["bucket"])
    # Walk each chunk once from its start, keeping the seqs that advanced.
    adv = F.aggregate(
        "evs",
        F.struct(F.col("start").cast("int").alias("cur"), F.array().cast("array<bigint>").alias("adv")),
        lambda acc, x: F.when(~x["probe"] & (x["u"] == acc["cur"] + 1),
                              F.struct(x["u"].cast("int").alias("cur"),
                                       F.array_append(acc["adv"], x["seq"]).alias("adv")))
        .otherwise(acc))
    chains = chunk.select(*KEYS, "bucket", F.col("start").cast("int").alias("start"),
                          adv["adv"].alias("adv"))
    out = e.join(chains, KEYS + ["bucket"])
    before = F.col("start") + F.size(F.filter("adv", lambda a: a < F.col("seq")))
    return out.withColumn("before", before.cast("int")).drop("adv", "start", "bucket")

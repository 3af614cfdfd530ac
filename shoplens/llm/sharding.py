"""Spread documents over shards of equal row counts, linked ones together.

Documents with equal texts are linked. All start on shards given by their hashes.
In each round the members of a group move to the shard that most of their
neighbours are on, as far as that shard's quota allows. Documents then stay where
that left them, but for the surplus of shards that are over-full, which fills up the
others to counts that differ by one at most. Documents without links move first.

Rounds work on counts per group and starting shard, so a group has no more rows
there than there are shards, however many documents it holds.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.common import checkpointed, small_side, text_of
from shoplens.operators.ranking import sequence_numbers

ROUNDS, LOTS = 6, 1024
#: How far a quota exceeds the mean while documents move; evening out takes the excess back.
SLACK = 1.1
#: How many groups a shard must have room for at least, to count them as small.
SMALL = 20


def propagate(cells: DataFrame, shards: int, capacity: int, rounds: int = ROUNDS) -> DataFrame:
    """Move cells (link, origin, n) towards their neighbours; adds ``label``, the shard each ends up on.

    A shard takes in no more than ``capacity`` less what wants to stay there. Ties
    between shards are broken anew in each round, so groups that found one full try another.
    In the last round, small groups that are still apart join without asking for room.
    """
    state = cells.withColumn("label", F.col("origin"))
    for i in range(rounds):
        held = state.groupBy("link", "label").agg(F.sum("n").alias("held"))
        best = held.groupBy("link").agg(
            F.max(F.struct("held", F.xxhash64("link", "label", F.lit(i)), "label")).alias("best"), F.sum("held").alias("members"))
        best = best.select("link", F.col("best.label").alias("target"), (F.col("members") * SMALL <= capacity).alias("small"))
        lot = F.pmod(F.xxhash64("link", "origin"), F.lit(LOTS))
        wishes = checkpointed(state.join(best, "link").withColumn("lot", lot))
        # At most shards * LOTS rows: the lots that a shard can take in, in order.
        loads = wishes.where("label = target").groupBy("target").agg(F.sum("n").alias("load"))
        asked = wishes.where("label <> target").groupBy("target", "lot").agg(F.sum("n").alias("n"))
        taken = F.sum("n").over(Window.partitionBy("target").orderBy("lot"))
        granted = (asked.withColumn("taken", taken).join(loads, "target", "left")
                   .where(F.col("taken") + F.coalesce("load", F.lit(0)) <= capacity)
                   .select("target", "lot", F.lit(True).alias("granted")))
        moves = F.col("granted") | (F.col("small") & F.lit(i == rounds - 1))
        state = checkpointed(wishes.join(F.broadcast(granted), ["target", "lot"], "left").select(
            "link", "origin", "n", F.when(moves, F.col("target")).otherwise(F.col("label")).alias("label")))
    return state


def even_out(placed: DataFrame, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with a ``label``, moving no more rows than even counts take.

    Rows are numbered per label, those that are ``alone`` last. The table of counts has a row a shard.
    """
    numbered = sequence_numbers(placed, ["label", "alone", "link", "key", "size"]).df
    found = {r["label"]: r["n"] for r in numbered.groupBy("label").agg(F.count("*").alias("n")).collect()}
    held = [found.get(i, 0) for i in range(shards)]
    least, more = divmod(sum(held), shards)
    fullest = sorted(range(shards), key=lambda i: (-held[i], i))[:more]
    quota = [least + (i in fullest) for i in range(shards)]
    before = lambda sizes: F.array(*[F.lit(n).cast("long") for n in accumulate(sizes[:-1], initial=0)])
    sizes = lambda values: F.array(*[F.lit(n).cast("long") for n in values])
    free = before([max(q - n, 0) for q, n in zip(quota, held)])
    own = F.col("label")
    at = F.col("seq") - 1 - before(held)[own]
    # The surplus rows of all shards are numbered on, and so are the free slots that they take.
    surplus = before([max(n - q, 0) for q, n in zip(quota, held)])[own] + F.col("at") - sizes(quota)[own]
    rows = numbered.withColumn("at", at).withColumn("extra", F.when(F.col("at") >= sizes(quota)[own], surplus))
    rows = rows.withColumn("shard", F.when(F.col("extra").isNull(), own).otherwise(
        F.size(F.filter(free, lambda first: first <= F.col("extra"))) - 1).cast("int"))
    taken = sizes(held)[F.col("shard")] + F.col("extra") - free[F.col("shard")]
    return rows.withColumn("slot", F.coalesce(taken, "at"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot) for every row.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as empty. Row
    counts of shards differ by one at most and slots run from 0 without a gap.
    Repeated rows and null keys are rows like any other.
    """
    body = text_of(text)
    rows = checkpointed(docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + F.lit(8)).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.xxhash64(body).alias("link")).withColumn("origin", F.pmod(F.xxhash64("key", "link"), F.lit(shards)).cast("int")))
    total = rows.count()
    cells = rows.groupBy("link", "origin").agg(F.count("*").alias("n"))
    linked = cells.groupBy("link").agg(F.sum("n").alias("members")).where("members > 1").select("link")
    moved = propagate(checkpointed(cells.join(linked, "link")), shards, int(SLACK * total / shards) + 1)
    placed = rows.join(small_side(moved.select("link", "origin", "label")), ["link", "origin"], "left")
    placed = placed.select("key", "size", "text_crc32", "link", F.coalesce("label", "origin").alias("label"), F.col("label").isNull().alias("alone"))
    return even_out(placed, shards).select(F.col("key").alias(key), "size", "text_crc32", "shard", "slot")

"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled into a queue. A document's virtual finish time is
the number of words its source has sent by then, divided by the source's target. At virtual
time 1 every source has sent its target, and all of them together the total budget: sorting
by finish time interleaves the sources in proportion, and cutting at time 1 ends the mix.
A source whose target exceeds its size sends its queue again, up to a number of passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORDS = r"[^\x20\x09-\x0D]+"
# Parts of one source's queue. Each is summed on its own, so no task sorts a whole source.
QUEUE_PARTS = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(values, position % len(weights)).alias("weight"))


def source_targets(sizes: DataFrame, passes: int) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): shares of the total by weight.

    No target exceeds ``passes`` times its source's size; what a capped source leaves is shared
    again among the others by weight. In order of size per weight, the sources before some
    point are capped and the rest share what remains, so one sorted pass finds the targets.
    """
    cap = F.col("source_size") * float(passes)
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(onward)
    leveled = sizes.withColumn("__level", F.when(level * F.col("weight") <= cap, level))
    return leveled.withColumn(
        "target", F.coalesce(F.least(cap, F.max("__level").over(everything) * F.col("weight")), cap)
    ).drop("__level")


def fair_queue(df: DataFrame, weights: DataFrame | tuple[float, ...], passes: int = 3, seed: int = 0) -> DataFrame:
    """Every row with its ``source_size``, ``target``, ``finish`` time and number of ``copies`` taken.

    ``df`` has ``doc_id``, ``source`` and ``size``; ``weights`` is a table of (source, weight) or
    weights given to the sources in turn. The budget is the total size. A copy is taken if at
    least half of it is sent by virtual time 1, which keeps each source within half a document
    of its target. A null source is a source like any other, a null size counts as 0, and a row
    of size 0 is never taken (it adds nothing). Repeated rows queue one by one. Columns of
    ``df`` named like a result column are replaced. The order depends on ids, sizes and the
    seed alone, so reruns agree.
    """
    rows = df.drop("source_size", "target", "finish", "copies").withColumns({
        "size": F.coalesce("size", F.lit(0)).cast("long"),
        # Null is the key 'n' and a name the key 'v' + name, so that null joins like a value.
        "__source": F.coalesce(F.concat(F.lit("v"), "source"), F.lit("n")),
        "__at": F.xxhash64(F.lit(seed), "doc_id", "size"),
    }).withColumn("__part", F.floor((F.col("__at") / 2.0**63 + 1) * (QUEUE_PARTS / 2)).cast("int"))
    parts = rows.groupBy("__source", "__part").agg(F.first("source").alias("source"), F.sum("size").alias("sent"))
    sizes = parts.groupBy("__source").agg(F.first("source").alias("source"), F.sum("sent").alias("source_size"))
    if isinstance(weights, tuple):
        weights = repeating_weights(sizes, weights)
    weights = weights.select(F.coalesce(F.concat(F.lit("v"), "source"), F.lit("n")).alias("__source"), "weight")
    targets = source_targets(sizes.join(weights, "__source"), passes).select("__source", "source_size", "target")
    earlier = Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("__source", "__part", F.coalesce(F.sum("sent").over(earlier), F.lit(0)).alias("__start"))
    queue = Window.partitionBy("__source", "__part").orderBy("__at", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.col("__start") + F.col("__sent")
    middle = sent - F.col("size") / 2
    copies = F.floor((F.col("target") - middle) / F.col("source_size")) + 1
    return (
        rows.withColumn("__sent", F.sum("size").over(queue))
        .join(starts.join(targets, "__source"), ["__source", "__part"])
        .withColumns({
            "finish": F.when(F.col("target") > 0, sent / F.col("target")).otherwise(F.lit(0.0)),
            "copies": F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(F.lit(passes), copies))).otherwise(0).cast("int"),
        })
        .drop("__source", "__at", "__part", "__sent", "__start")
    )


def mixed(queued: DataFrame) -> DataFrame:
    """The mix itself: one row per copy taken, range-sorted by virtual finish time.

    ``finish`` becomes the copy's own time; the columns are those of ``fair_queue``.
    """
    again = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("__pass")
    later = (F.col("__pass") - 1) * F.col("source_size") / F.col("target")
    return (
        queued.where("copies > 0").select("*", again)
        .withColumn("finish", F.col("finish") + later)
        .drop("__pass")
        .orderBy("finish", "doc_id")
    )

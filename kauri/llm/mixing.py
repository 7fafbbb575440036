"""Mixing sources to target weights by apportioned blocks of words."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kauri.llm.groups import own_columns, settle
from kauri.sources.tables import read_table

#: Weights given to the sources in turn, and words of the mix by words of the corpus.
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5

#: A source is repeated at most this often.
MOST_REPEATS = 2

#: Words of a block and of a shard; the seed that orders documents.
BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
SEED = 20_240

WORD = r"[^\x20\x09-\x0D]+"


def quotas(weights: np.ndarray, most: np.ndarray, blocks: int) -> np.ndarray:
    """Sainte-Laguë apportionment: blocks for each source, none above its ``most``.

    Each block goes to the source with the highest quotient weight / (2 n + 1),
    n being the blocks it has; ties go to the first source. A divisor found by
    bisection grants all but the last few at once.
    """
    weights, most = np.asarray(weights, dtype=float), np.asarray(most, dtype=np.int64)
    blocks = min(blocks, int(most[weights > 0].sum()))
    low, high = 0.0, 2 * float(weights.max(initial=0)) + 1
    granted = np.zeros(len(weights), dtype=np.int64)
    for _ in range(60):
        middle = (low + high) / 2
        # The tiny allowance leaves exact ties to the queue below.
        given = np.minimum(most, np.floor((weights / middle + 1) / 2 * (1 - 1e-12)).astype(np.int64))
        if given.sum() <= blocks:
            granted, high = given, middle
        else:
            low = middle
    queue = [(-w / (2 * n + 1), i) for i, (w, n) in enumerate(zip(weights, granted)) if w > 0 and n < most[i]]
    heapq.heapify(queue)
    for _ in range(blocks - int(granted.sum())):
        _, i = heapq.heappop(queue)
        granted[i] += 1
        if granted[i] < most[i]:
            heapq.heappush(queue, (-weights[i] / (2 * granted[i] + 1), i))
    return granted


def source_targets(sizes: DataFrame, share: float = SHARE, weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, get the weights in turn. A target
    is the source's share by weight of ``share`` times all words, but at most
    ``most_repeats`` times its size; what that leaves over goes to the others by
    weight. With the sources in order of limit by weight, the level at which
    the rest share is the highest of the levels computed after each limit.
    """
    everything = Window.partitionBy()
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)]
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0.0)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), none))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), none)))
    return (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most_repeats))
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, share: float = SHARE, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
        seed: int = SEED, shard_words: int = SHARD_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words
    wanted of its source), ``taken`` (repeats counted), and ``repeats`` and
    ``first_words``: the mix has the whole text ``repeats`` times and once more
    its first ``first_words`` words.

    Documents are dealt to shards by a seeded hash. Within a shard, a source's
    documents in seeded order are one stream of words, cut into equal blocks.
    The shard's blocks are apportioned to the sources by their targets, and a
    quota takes its stream from the start, as often as needed. Shards hold
    about ``shard_words`` words, so no source is ordered in one task.

    Reads ``doc_id``, ``source`` and ``text``. Null and wordless texts have
    size 0 and nothing is taken. Null sources are one source. Rows with a null
    or repeated doc_id are documents of their own; rows equal in id and text are
    taken alike. An empty table gives no rows.
    """
    sized = settle(docs.select("doc_id", F.col("source").cast("string").alias("source"),
                               F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                               _place(seed).alias("place")))
    targets = settle(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), share, weights, most_repeats))
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    sized = sized.withColumn("shard", F.pmod("place", F.lit(max(1, -(-words // shard_words)))))

    def apportion(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("source", na_position="last", kind="stable")
        stream = shard["stream"].to_numpy()
        blocks = np.maximum(1, np.rint(stream / block_words)).astype(np.int64)
        wanted = shard["target"].to_numpy() * blocks / np.maximum(shard["source_size"].to_numpy(), 1)
        quota = quotas(wanted, np.where(stream > 0, most_repeats * blocks, 0), int(np.rint(wanted.sum())))
        return shard.assign(repeats=quota // blocks, rest=(quota % blocks) * stream // blocks)

    streams = sized.groupBy("shard", "source").agg(F.sum("size").alias("stream")).alias("s").join(
        targets.alias("t"), F.expr("s.source <=> t.source")).select("shard", "s.source", "stream", "source_size", "target")
    shares = streams.groupBy("shard").applyInPandas(
        apportion, "shard long, source string, stream long, source_size long, target double, repeats long, rest long")
    before = Window.partitionBy("shard", "source").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    first = F.greatest(F.lit(0).cast("long"), F.least(F.col("rest") - F.col("start"), F.col("size")))
    return (placed.alias("d").join(shares.alias("q"), F.expr("d.shard = q.shard and d.source <=> q.source"))
            .select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size") + first).alias("taken"),
                    "repeats", first.alias("first_words"), "place"))


def _place(seed: int) -> Column:
    """Where a document stands in the seeded order; rows equal in id and text stand together."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


@own_columns("_at", "_place", "_size", "_words", "repeats", "first_words")
def mixed_documents(docs: DataFrame, seed: int = SEED, **options: float) -> DataFrame:
    """The mix itself, with the columns of ``docs``: every text as often as :func:`mix` takes it.

    At most one document of a source and shard is cut: it ends after the last
    word taken. Documents of which nothing is taken are left out.
    """
    taken = (mix(docs, seed=seed, **options).where("taken > 0")
             .select(F.col("place").alias("_place"), F.col("size").alias("_size"), "repeats", "first_words").distinct()
             .select("_place", F.explode(F.expr(
                 "concat(array_repeat(_size, int(repeats)), if(first_words > 0, array(first_words), array()))")).alias("_words"), "_size"))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, F.col("_words").cast("int")), "")
    return (docs.withColumn("_at", _place(seed)).join(taken, F.col("_at") == F.col("_place"))
            .withColumn("text", F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(start)).select(docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every row of ``documents``."""
    return mix(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")

"""Hard negatives: for an anchor and a row of its label, the rows of other labels that score almost as high."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kauri.llm.groups import map_groups, settle
from kauri.sources.tables import read_table

#: Rows and anchors that meet in one group, and rows of a list that is searched at once.
GROUP_ROWS = 4096
GROUP_ANCHORS = 4096
LIST_ROWS = 2048

#: Buckets by length for each doubling of it.
BUCKETS_PER_DOUBLING = 4

#: Coordinates of an anchor by which candidates are chosen.
FOCUS = 3

#: Longest vectors whose inner products are exact in double precision, squared.
MOST_SQUARED = float(1 << 53)

_LEAST, _MOST = -(1 << 62), 1 << 62


class CoordinateLists:
    """Vectors of similar length, listed by the value of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = float(lengths.max())
        self.units = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.units, axis=0)
        self.sorted = np.take_along_axis(self.units, self.order, axis=0).T.copy()

    def candidates(self, anchor: np.ndarray, least: float) -> np.ndarray | slice:
        """Rows that can have an inner product of ``least`` or more with the anchor.

        Such a row's direction is within an angle a of the anchor's. On a
        coordinate where the anchor's direction has the angle b, the row's then
        lies between b - a and b + a, so its value lies in one range of the
        coordinate's list. The shortest range of the anchor's largest
        coordinates is cut down to the rows that are in the others too.
        """
        length = float(np.linalg.norm(anchor))
        if least <= 0 or not length or not self.longest:
            return slice(None)
        if least > length * self.longest * (1 + 1e-9):
            return np.empty(0, dtype=np.int64)
        reach = np.arccos(min(1.0, least / (length * self.longest)))
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        angle = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(np.pi, angle + reach)) - 1e-7, np.cos(np.maximum(0, angle - reach)) + 1e-7
        ranges = [(np.searchsorted(self.sorted[f], lo), np.searchsorted(self.sorted[f], hi, "right")) for f, lo, hi in zip(focus, low, high)]
        best = min(range(len(focus)), key=lambda i: ranges[i][1] - ranges[i][0])
        start, end = ranges[best]
        if 2 * (end - start) > len(self.vectors):
            return slice(None)
        rows = self.order[start:end, focus[best]]
        values = self.units[np.ix_(rows, focus)]
        return rows[((values >= low) & (values <= high)).all(axis=1)]


def _search(table: pa.Table, same: bool, best: int) -> list[tuple[int, int, int, int, int]]:
    """Best rows of one group for each of its anchors and each of the anchor's ranges of scores."""
    is_anchor = table.column("is_anchor").to_numpy()
    rows, anchors = table.filter(pa.array(~is_anchor)), table.filter(pa.array(is_anchor))
    if not rows.num_rows or not anchors.num_rows:
        return []

    def columns(part: pa.Table) -> tuple[np.ndarray, ...]:
        vectors = part.column("vector").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(part.num_rows, -1)
        return vectors, *(part.column(c).to_numpy() for c in ("node", "label", "vec_id"))

    vectors, nodes, labels, ids = columns(rows)
    lists = [(at, CoordinateLists(vectors[at:at + LIST_ROWS])) for at in range(0, len(vectors), LIST_ROWS)]
    found = []
    for anchor, node, label, low, high in zip(*columns(anchors)[:3], anchors.column("low").to_pylist(), anchors.column("high").to_pylist()):
        # Scores, ids and nodes of the best rows so far, by range; ``low`` rises to the last place of a full range.
        held = [[] for _ in low]
        for at, part in lists:
            rows = part.candidates(anchor, min(low))
            scores = (part.vectors[rows] @ anchor).astype(np.int64)
            part_ids, part_nodes = ids[at:at + LIST_ROWS][rows], nodes[at:at + LIST_ROWS][rows]
            good = np.flatnonzero((scores >= min(low)) & ((labels[at:at + LIST_ROWS][rows] == label) == same) & (part_nodes != node))
            good = good[np.lexsort((part_ids[good], -scores[good]))]
            falling = -scores[good]
            for i, most in enumerate(high):
                first = np.searchsorted(falling, -most)
                chosen = good[first:min(first + best, np.searchsorted(falling, -low[i], "right"))]
                if len(chosen):
                    held[i] = sorted([*held[i], *zip((-scores[chosen]).tolist(), part_ids[chosen].tolist(), part_nodes[chosen].tolist())])[:best]
                    if len(held[i]) == best:
                        low[i] = max(low[i], -held[i][-1][0])
        found += [(node, i, row_id, -score, row_node) for i, some in enumerate(held) for score, row_id, row_node in some]
    return found


def _best_rows(rows: DataFrame, anchors: DataFrame, same: bool, best: int) -> DataFrame:
    """For every anchor and range of scores, its ``best`` rows of the same label or of others.

    Returns the anchor's ``node``, the number of the ``range``, ``found_id``,
    ``score`` and ``place`` (from 1). ``anchors`` have lists ``low`` and
    ``high`` with the ends of their ranges. Every bucket of rows meets every
    block of anchors in a group of bounded size.
    """
    schema = "node long, range int, found_id long, score long, found_node long"

    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        found = [row for low, high in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows])
                 for row in _search(table.slice(low, high - low), same, best)]
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.table([pa.array(c, kind) for c, kind in zip(list(zip(*found)) or [[]] * 5, kinds)],
                        ["node", "range", "found_id", "score", "found_node"])

    spark = rows.sparkSession
    sizes = rows.groupBy("width", "length_bucket").count().orderBy("width", "length_bucket").collect()
    blocks = max(1, -(-anchors.count() // GROUP_ANCHORS))
    places, widths, number = [], {}, 0
    for width, bucket, count in sizes:
        parts = -(-count // GROUP_ROWS)
        places.append((width, bucket, number, parts))
        widths[width] = (widths.get(width, (number,))[0], number + parts - 1)
        number += parts
    if not places:
        return spark.createDataFrame([], schema.replace("found_node long", "place int"))
    buckets = spark.createDataFrame(places, "width int, length_bucket int, first long, parts int")
    spans = spark.createDataFrame([(w, *span) for w, span in widths.items()], "width int, first long, last long")
    none = F.lit(None).cast("array<long>")
    columns = ["bucket", "block", "is_anchor", "node", "vec_id", "label", "vector", "low", "high"]
    dealt = (rows.join(buckets, ["width", "length_bucket"])
             .withColumns({"bucket": F.col("first") + F.pmod(F.col("node"), F.col("parts")), "is_anchor": F.lit(False),
                           "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "low": none, "high": none}).select(columns))
    asking = (anchors.join(spans, "width")
              .withColumns({"bucket": F.explode(F.sequence("first", "last")), "is_anchor": F.lit(True),
                            "block": F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")}).select(columns))
    found = map_groups(dealt.union(asking), ["bucket", "block"], schema, work)
    order = Window.partitionBy("node", "range").orderBy(F.desc("score"), "found_id", "found_node")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= best).drop("found_node")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels in a range below.

    Reads ``vec_id``, ``label`` (a whole number) and ``vector`` (whole numbers).
    A score is the inner product with the anchor; equal scores stand in order of
    vec_id. An anchor's ``positives`` are its highest-scoring other rows of its
    label. For each of them, the ``negatives`` are the highest-scoring rows of
    other labels whose score is ``least_percent`` to ``most_percent`` of the
    positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in any of the three columns or within the vector take no
    part, nor do empty vectors and those of a squared length above 2^53, whose
    scores would not be exact. Vectors of different width have no score. Rows
    that are equal in all three columns count once. No rows give no result.
    """
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    usable = settle(
        rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.col("vector").cast("array<long>").alias("vector"), is_anchor.alias("asks"))
        .where("vec_id is not null and label is not null and size(vector) > 0 and forall(vector, x -> x is not null)")
        .withColumn("squared", squared).where(F.col("squared") <= MOST_SQUARED)
        .dropDuplicates(["vec_id", "label", "vector"])
        .select("vec_id", "label", F.col("vector").cast("array<int>").alias("vector"), "asks", F.size("vector").alias("width"),
                F.floor(F.log2(F.greatest("squared", F.lit(1.0))) / 2 * BUCKETS_PER_DOUBLING).cast("int").alias("length_bucket"),
                F.xxhash64("vec_id", "label", "vector").alias("node")))
    anchors = usable.where("asks")
    ends = {"low": F.array(F.lit(_LEAST)), "high": F.array(F.lit(_MOST))}
    near = settle(_best_rows(usable, anchors.withColumns(ends), True, positives)
                  .select("node", "place", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Whole numbers in a range: the lower end is rounded up, the upper one down.
    low = F.expr(f"-floor(-positive_score * {least_percent}bd / 100)").cast("long")
    high = F.expr(f"floor(positive_score * {most_percent}bd / 100)").cast("long")
    ranges = near.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("place", low.alias("low"), high.alias("high")))).alias("r"))
    asking = anchors.join(ranges.select("node", F.col("r.low").alias("low"), F.col("r.high").alias("high")), "node")
    found = _best_rows(usable, asking, False, negatives).withColumn("to_positive", F.col("range") + 1)
    return (found.alias("f").join(near.alias("p"), F.expr("f.node = p.node and f.to_positive = p.place"))
            .join(anchors.select(F.col("node").alias("anchor"), F.col("vec_id").alias("anchor_id")), F.col("f.node") == F.col("anchor"))
            .select("anchor_id", "positive_id", F.col("f.place").alias("rank"), F.col("found_id").alias("negative_id"),
                    "positive_score", F.col("f.score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives from the whole ``embeddings`` table, for every 50th vector.

    Components are rounded down to 1/256. Every seventh vector is moved to the
    next of the ten labels, so that each label also has rows that don't resemble it.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # Infinite and undefined components have no whole number, so they become null here.
    whole = F.expr("transform(embedding, x -> if(abs(double(x)) < double('infinity'), floor(256 * double(x)), null))")
    return hard_negatives(read_table(spark, root, "embeddings").select("vec_id", moved.alias("label"), whole.alias("vector")), F.col("vec_id") % 50 == 0)

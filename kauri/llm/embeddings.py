"""Near-duplicate vectors: spherical k-means cells, compared in blocks within each cell."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kauri.llm.components import components
from kauri.llm.groups import block_pairs, map_groups, settle
from kauri.sources.tables import read_table

#: Least cosine of linked vectors.
MIN_COSINE = 0.98

#: How far around cell borders partners are looked for, in standard deviations
#: of a random direction. None looks as far as a partner can possibly be.
BORDER = 4.0

#: Vectors that the cell centres are fitted on at most; every vector is indexed and compared.
FIT_ROWS = 20_000

#: Vectors wanted in a cell, and the most cells. Cells above a block are compared block by block.
CELL_ROWS = 4096
MAX_CELLS = 1024
BLOCK_ROWS = 1024


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit-length centres of ``cells`` groups of unit vectors by spherical k-means."""
    rng = np.random.default_rng(seed)
    centres = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, min_cosine: float, border: float | None = BORDER) -> tuple[np.ndarray, np.ndarray]:
    """Positions and cells: each unit vector's nearest cell first, then all that may be its partners' nearest.

    Linked unit vectors x and y are at most r = sqrt(2 - 2 min_cosine) apart.
    If y is nearest to centre c and x to b, then x.b - x.c <= (y - x).(c - b),
    which is r |b - c| at most. That needs y - x to point from b to c; the
    component of a random direction along it has the standard deviation
    1 / sqrt(n) in n dimensions. A vector is copied to the cells within
    ``border`` of these, so linked vectors meet in the nearest cell of each but
    for a few in a hundred thousand. Without ``border`` they always meet, at
    the price of far more copies.
    """
    reach = np.sqrt(2 - 2 * min_cosine) + 1e-9
    if border is not None:
        reach *= min(1.0, border / np.sqrt(vectors.shape[1]))
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
    near = vectors @ centres.T
    home = np.argmax(near, axis=1)
    met = near[np.arange(len(vectors)), home][:, None] - near <= reach * apart[home] + 1e-9
    met[np.arange(len(vectors)), home] = True
    row, cell = np.nonzero(met)
    order = np.argsort(cell != home[row], kind="stable")
    return row[order], cell[order]


def _usable() -> Column:
    """The vector in double precision if its row can have links, else null."""
    finite = F.expr("size(embedding) > 0 and forall(embedding, x -> coalesce(not isnan(x) and abs(x) < double('infinity'), false))"
                    " and exists(embedding, x -> x <> 0)")
    return F.when(F.col("label").isNotNull() & finite, F.expr("transform(embedding, x -> double(x) + 0d)"))


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """Distinct (label, vector) with the smallest id and the number of their rows; unusable vectors left out."""
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", _usable().alias("vector")).where("vector is not null")
            .groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
            .select("label", "vector", "first_id", "copies", F.xxhash64("label", "vector").alias("node")))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = array.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centres(distinct: DataFrame, total: int, fit_rows: int, cell_rows: int) -> dict[int, np.ndarray]:
    """Centres by vector length, fitted on the ``fit_rows`` vectors of lowest hash."""
    sample = distinct.orderBy("node").limit(fit_rows).select("vector").toArrow().column("vector")
    widths = np.array([len(v) for v in sample])
    cells = min(MAX_CELLS, -(-total // cell_rows))
    return {int(w): fit_centres(_matrix(sample.filter(pa.array(widths == w)), int(w)), cells) for w in np.unique(widths)}


def _to_cells(distinct: DataFrame, centres: dict[int, np.ndarray], min_cosine: float, border: float | None) -> DataFrame:
    schema = "cell long, home boolean, width int, node long, copies long, vector array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                units = _matrix(part.column("vector"), int(width))
                known = centres.get(int(width), np.eye(1, int(width)))
                for at in range(0, len(units), 512):
                    row, cell = cells_of(units[at:at + 512], known, min_cosine, border)
                    first = np.zeros(len(row), dtype=bool)
                    first[:len(units[at:at + 512])] = True
                    chosen = part.take(pa.array(row + at))
                    label = chosen.column("label_key").to_numpy()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(label * MAX_CELLS + cell), pa.array(first), chosen.column("width"), chosen.column("node"),
                         chosen.column("copies"), pa.FixedSizeListArray.from_arrays(units[row + at].ravel(), int(width)).cast(pa.list_(pa.float64()))],
                        ["cell", "home", "width", "node", "copies", "vector"])

    return distinct.select(F.col("label").cast("long").alias("label_key"), F.size("vector").alias("width"),
                           "node", "copies", "vector").mapInArrow(run, schema)


def _lowest_linked(linked: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For every node, the lowest one it reaches over the links of a symmetric matrix."""
    low = nodes.copy()
    while True:
        new = np.minimum(low, np.where(linked, low[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (new == low).all():
            return low
        low = new


def compare_blocks(cells: DataFrame, min_cosine: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per vector and compared block: rows linked directly (``links``) and the lowest vector connected (``low``).

    A pair of vectors can meet in several cells; it is counted in the nearest
    cell of the one with the lower node number.
    """
    schema = "node long, low long, links long"

    def work(table: pa.Table, starts: np.ndarray) -> pa.Table:
        side, home = table.column("side").to_numpy(), table.column("home").to_numpy()
        crossing = table.column("block_a").to_numpy() != table.column("block_b").to_numpy()
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        widths, vectors = table.column("width").to_numpy(), table.column("vector")
        found = []
        for low, high in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
            part = slice(low, high)
            units = vectors.slice(low, high - low).combine_chunks().flatten().to_numpy().reshape(high - low, widths[low])
            linked = units @ units.T >= min_cosine
            np.fill_diagonal(linked, False)
            if crossing[low]:
                linked &= side[part][:, None] != side[part][None, :]
            if not linked.any():
                continue
            number = nodes[part]
            counts = np.where(number[:, None] < number[None, :], home[part][:, None], home[part][None, :]) & linked
            some = np.flatnonzero(linked.any(axis=1))
            found.append((number[some], _lowest_linked(linked[np.ix_(some, some)], number[some]), (counts @ copies[part])[some]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("node", "low", "links"), columns)))

    dealt = block_pairs(cells, ["cell", "width"], "node", block_rows)
    return map_groups(dealt, ["cell", "width", "block_a", "block_b"], schema, work)


def near_duplicate_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, fit_rows: int = FIT_ROWS,
                           cell_rows: int = CELL_ROWS, block_rows: int = BLOCK_ROWS, border: float | None = BORDER) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine`` and keep one of each group.

    Reads ``vec_id``, ``embedding`` and ``label`` (a whole number); other
    columns may have any name. Returns one row per input row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id
    reachable) and ``kept`` (the row is that representative). A vector with a
    null label links with nothing, nor does one that is null, empty, all zero
    or holds a null or non-finite component, nor vectors of different length.
    Equal vectors are compared once and counted as often as they come.
    Repeated vec_ids count as separate rows, and a null vec_id is never kept.
    """
    distinct = settle(_unit_vectors(rows))
    total = distinct.count()
    found = distinct.select("node", F.lit(0).cast("long").alias("links"), "node").limit(0).toDF("node", "links", "low")
    if total:
        centres = _centres(distinct, total, fit_rows, cell_rows)
        cells = settle(_to_cells(distinct, centres, min_cosine, border))
        found = settle(compare_blocks(cells, min_cosine, block_rows))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select("node", "low")).withColumnRenamed("node", "member")
    rooted = (distinct.join(links, "node", "left").join(roots, F.col("node") == F.col("member"), "left")
              .select("node", "first_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component")), "root").select(
        "node", "component", (F.col("links") + F.col("copies") - 1).alias("links"))
    # Hashes pass over nulls, so only usable vectors get a key.
    keyed = (rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", _usable().alias("vector"))
             .select("vec_id", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")).alias("key")))
    return keyed.join(named, keyed["key"] == named["node"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(False)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))

"""Building blocks for jobs that compare rows: bounded groups, lineage cuts and columns with clashing names."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kauri.session import checkpoint_root


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a plan that reads it back.

    Later uses neither recompute it nor depend on executors that have gone.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def own_columns(*names: str) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Decorate a function from documents to documents that adds columns ``names`` on its way.

    Columns of the documents that have such a name are given another one meanwhile.
    """
    def decorate(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(work)
        def wrapper(docs: DataFrame, *args: object, **options: object) -> DataFrame:
            taken = {c.lower() for c in docs.columns}
            free = (name for i in range(2 * len(taken) + 1) if (name := f"_column_{i}") not in taken)
            other = {c: next(free) for c in docs.columns if c.lower() in names}
            result = work(docs.withColumnsRenamed(other), *args, **options)
            return result.withColumnsRenamed({new: old for old, new in other.items()})
        return wrapper
    return decorate


def block_pairs(rows: DataFrame, cell: list[str], member: str, block_rows: int) -> DataFrame:
    """Deal the members of every cell out so that each two of them meet in a bounded group.

    A cell of ``n`` members is cut into ``ceil(n / block_rows)`` blocks by a
    hash of ``member``. The result carries one row per member and pair of
    blocks: ``block_a <= block_b`` name the pair, ``side`` is 0 for a member of
    block a and 1 for one of block b. A group (cell, block_a, block_b) holds
    about ``2 * block_rows`` rows however large its cell is. Cells of one
    member have nobody to meet and are left out.
    """
    sizes = (rows.groupBy(*cell).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
             .select(*cell, F.ceil(F.col("members") / block_rows).cast("int").alias("blocks")))
    mine = F.pmod(F.xxhash64(member), F.col("blocks")).cast("int")
    return (rows.join(sizes, cell)
            .withColumn("mine", mine)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("block_a", F.least("mine", "other"))
            .withColumn("block_b", F.greatest("mine", "other"))
            .withColumn("side", (F.col("mine") != F.col("block_a")).cast("int"))
            .drop("mine", "other", "blocks"))


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new group begins in rows sorted by ``keys``."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def map_groups(df: DataFrame, keys: list[str], schema: str,
               work: Callable[[pa.Table, np.ndarray], pa.Table]) -> DataFrame:
    """Apply ``work`` to whole groups of rows with equal, non-null numeric ``keys``.

    ``work`` gets a table of one or more complete groups and the positions at
    which they begin, so thousands of small groups cost one call. Only the
    group that a batch leaves unfinished is held over to the next.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = {key: batch.column(key)[-1].as_py() for key in keys}
            if held and all(held[-1].column(key)[-1].as_py() == last[key] for key in keys):
                held.append(batch)
                continue
            table = pa.Table.from_batches([*held, batch])
            starts = _starts(table, keys)
            end = int(starts[-1])
            if end:
                yield from work(table.slice(0, end), starts[:-1]).to_batches()
            held = table.slice(end).to_batches()
        if held:
            table = pa.Table.from_batches(held)
            yield from work(table, _starts(table, keys)).to_batches()

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)

"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least t lie within epsilon = sqrt(2 - 2t) of each other, also along every
principal axis. Vectors are sorted by the cells of a grid of that width on the leading axes and cut into
blocks. Only blocks whose bounding boxes come within epsilon meet; within a meeting, intervals of the
sequence are halved again and again and distant halves are skipped before any product is formed.

Equal vectors lie side by side in the sorted sequence. Each run of them takes one place in a block, with
the number of its copies, so a large group of copies meets others once and is never compared with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytally.llm.components import components, settle

#: Vectors from which the principal axes are taken; the axes decide about speed, never about results.
AXES_FROM = 10_000
#: Leading axes that boxes are drawn on, and those of them that make up the grid.
AXES, GRID = 8, 3
#: Vectors in a block, and in the smallest interval that is not halved any more.
BLOCK, SMALL = 1024, 128


def _unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """The leading axes of a bounded sample of vectors of ``size`` numbers, as columns."""
    rows = vectors.where(F.size("v") == size).orderBy(F.xxhash64("id")).limit(AXES_FROM).select("v").toArrow()
    unit = _unit(_matrix(rows.column(0)))
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1][:, : min(AXES, size)]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance between the bounding boxes of two sets of points."""
    gap = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    return float(np.sqrt((gap**2).sum()))


def links_between(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of unit vectors with a cosine of ``least`` or more.

    If ``same``, the two are one sequence, and each pair comes once, the first place being the smaller.
    """
    reach = np.sqrt(max(2 - 2 * least, 0)) + 1e-9
    at, bt = a @ axes, b @ axes

    def join(i: int, k: int, j: int, m: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if i >= k or j >= m or (same and m <= i) or _apart(at[i:k], bt[j:m]) > reach:
            return
        if max(k - i, m - j) <= SMALL:
            x, y = np.nonzero(a[i:k] @ b[j:m].T >= least)
            x, y = x + i, y + j
            yield (x[x < y], y[x < y]) if same else (x, y)
        elif k - i >= m - j:
            half = (i + k) // 2
            yield from join(i, half, j, m)
            yield from join(half, k, j, m)
        else:
            half = (j + m) // 2
            yield from join(i, k, j, half)
            yield from join(i, k, half, m)

    return join(0, len(a), 0, len(b))


def _blocks(sorted_rows: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """Up to BLOCK different sorted vectors of one label and size a row, with their bounding boxes.

    ``runs`` numbers the runs of equal vectors, ``counts`` their rows and ``ids`` the first id of each. The
    further ids of a run are rows of their own, without vectors: up to BLOCK ``ids`` for one of ``runs``.
    """

    def block(held: list[tuple], counts: list[int], runs: list[int]) -> dict:
        label, size = held[0][:2]
        values = np.array([row[3] for row in held], np.float64)
        places = _unit(values) @ axes[size]
        found = {"label": label, "size": size, "runs": runs, "counts": counts, "ids": [row[2] for row in held]}
        return found | {"vectors": values.tobytes(), "low": places.min(0).tolist(), "high": places.max(0).tolist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        counts: list[int] = []
        copies: list[int] = []
        # Numbers of runs are unique over all tasks.
        number = TaskContext.get().partitionId() << 40

        def give(row: dict) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([row], schema=kinds)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                same = held and held[-1][:2] == row[:2] and held[-1][3] == row[3]
                if copies and (not same or len(copies) == BLOCK):
                    yield give({"runs": [number + len(held) - 1], "ids": copies})
                    copies = []
                if same:
                    counts[-1] += 1
                    copies.append(row[2])
                    continue
                if held and (len(held) == BLOCK or held[0][:2] != row[:2]):
                    yield give(block(held, counts, list(range(number, number + len(held)))))
                    number += len(held)
                    held, counts = [], []
                held.append(row)
                counts.append(1)
        if copies:
            yield give({"runs": [number + len(held) - 1], "ids": copies})
        if held:
            yield give(block(held, counts, list(range(number, number + len(held)))))

    longs, doubles = pa.list_(pa.int64()), pa.list_(pa.float64())
    kinds = pa.schema({"label": pa.int64(), "size": pa.int32(), "runs": longs, "counts": longs, "ids": longs, "vectors": pa.binary(), "low": doubles, "high": doubles})
    return sorted_rows.mapInArrow(run, "label long, size int, runs array<long>, counts array<long>, ids array<long>, vectors binary, low array<double>, high array<double>")


def link_vectors(
    vectors: DataFrame, least: float = 0.93, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links`` and ``component_id``.

    Vectors link if their whole-number labels are equal and not null, they have as many numbers, and their cosine in double
    precision is ``least`` or more. ``n_links`` counts the other vectors linked directly, ``component_id``
    is the smallest id reachable. Null, empty and zero vectors and those with null or non-finite numbers link
    with nothing. Equal vectors always link. Rows that share an id are one node whose links add up. A meeting of
    two blocks returns a row per linked vector, never the pairs.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(label).cast("long").alias("label"), F.col(embedding).cast("array<double>").alias("v"))
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & whole & F.exists("v", lambda x: x != 0))
    axes = {row.n: principal_axes(fit, row.n) for row in fit.select(F.size("v").alias("n")).distinct().collect()}
    width = float(np.sqrt(max(2 - 2 * least, 1e-6)))

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for v in batch.column(3).to_pylist():
                place = _unit(np.array([v])) @ axes[len(v)][:, :GRID]
                found.append(np.floor(place[0] / width).astype(int).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], ["label", "size", "id", "v", "cell"])

    gridded = fit.select("label", F.size("v").alias("size"), "id", "v").mapInArrow(cells, "label long, size int, id long, v array<double>, cell array<int>")
    # The hash brings equal vectors together; the id after it lets several tasks share a large group of them.
    order = ["label", "size", "cell", "copy", "id"]
    dealt = gridded.withColumn("copy", F.xxhash64("v")).repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    written = settle(_blocks(dealt.select("label", "size", "id", "v"), axes).withColumn("block", F.monotonically_increasing_id()))
    blocks = written.where("vectors IS NOT NULL")
    meetings = block_pairs(blocks, width)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, size, runs, counts, ids, va, other_runs, other_counts, other_ids, vb in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                same = a == b
                x = _unit(np.frombuffer(va).reshape(-1, size))
                y = x if same else _unit(np.frombuffer(vb).reshape(-1, size))
                if not same:
                    runs, counts, ids = runs + other_runs, counts + other_counts, ids + other_ids
                runs, copies, nodes = np.array(runs), np.array(counts), np.array(ids)
                # The rows of a run link with each other; they are counted where the block meets itself.
                links, root = copies - 1 if same else np.zeros(len(nodes), np.int64), np.arange(len(nodes))
                found = [(i, j if same else j + len(x)) for i, j in links_between(x, y, axes[size], least, same)]
                i, j = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                while (root[i] != root[j]).any():
                    low = np.minimum(root[i], root[j])
                    np.minimum.at(root, i, low)
                    np.minimum.at(root, j, low)
                    root = root[root]
                hit = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (runs[hit], nodes[hit], links[hit], nodes[root[hit]])], ["run", "id", "n", "root"])

    parts = ["runs", "counts", "ids", "vectors"]
    x, y = (blocks.select(F.col("block").alias(k), "size", *(F.col(c).alias(f"{c}_{k}") for c in parts)) for k in "ab")
    paired = meetings.join(x, "a").join(y.drop("size"), "b").select("a", "b", "size", *(f"{c}_{k}" for k in "ab" for c in parts))
    linked = settle(paired.mapInArrow(meet, "run long, id long, n long, root long"))
    # Further rows of a run have the links of its first.
    by_run = linked.groupBy("run").agg(F.sum("n").alias("n"), F.min("id").alias("root"))
    copies = settle(written.where("vectors IS NULL").select(F.get("runs", F.lit(0)).alias("run"), F.explode("ids").alias("id")).join(by_run, "run").select("id", "n", "root"))
    linked = linked.select("id", "n", "root").unionByName(copies)
    counts = linked.groupBy("id").agg(F.sum("n").alias("n_links"))
    groups = components(linked, "id", "root").withColumnRenamed("node", "id")
    return (
        rows.select("id")
        .join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )


def block_pairs(blocks: DataFrame, width: float) -> DataFrame:
    """``a`` and ``b`` (``a <= b``) for blocks of one label whose boxes are at most ``width`` apart.

    Blocks are matched by the grid cells that their boxes touch on the first axis, then by whole boxes.
    """
    first, last = (F.floor(F.get(c, F.lit(0)) / width) for c in ("low", "high"))
    box = ["block", "label", "size", "low", "high"]
    a = blocks.select(*box, F.explode(F.sequence(first, last)).alias("cell")).alias("x")
    b = blocks.select(*box, F.explode(F.sequence(first - 1, last + 1)).alias("cell")).alias("y")
    gaps = F.transform(
        F.arrays_zip("x.low", "x.high", F.col("y.low").alias("low2"), F.col("y.high").alias("high2")),
        lambda g: F.greatest(g["low"] - g["high2"], g["low2"] - g["high"], F.lit(0.0)),
    )
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, g: total + g * g)
    same = (F.col("x.label") == F.col("y.label")) & (F.col("x.size") == F.col("y.size")) & (F.col("x.cell") == F.col("y.cell"))
    return (
        a.join(b, same)
        .where((F.col("x.block") <= F.col("y.block")) & (apart <= width * width + 1e-6))
        .select(F.col("x.block").alias("a"), F.col("y.block").alias("b"))
        .distinct()
    )

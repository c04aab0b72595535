"""Groups of vectors that lie close together, directly or through a chain of others.

Every pair within the limit counts, so the search is exact.  Unit vectors are
dealt to the nearest of some pivots.  Two vectors within distance r of each
other meet if each vector also visits the cells whose border is within r of it.
One of the two visits is enough, so only later cells are visited, and visitors
are compared with the members of a cell but not with each other.  Large cells
are cut into blocks, and each pair of blocks meets in a task of its own.  A task
returns no list of all close pairs but links that connect the same vectors, one
for each vector at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quiver.functions import vectors as V
from quiver.operators import blocks
from quiver.operators.components import connected_components
from quiver.operators.writes import write_version
from quiver.runtime import ship_package
from quiver.sources.collections import fresh_path

PIVOTS = 128
CANDIDATES = 32  # rows looked at for each pivot
BLOCK_ROWS = 16_000
STEP_ROWS = 256  # vectors compared with all others of a task at once
DOUBT = 1e-9  # matrix products this near the limit are computed again in the exact order


def _unit(X: np.ndarray) -> np.ndarray:
    return X / np.sqrt(blocks.seq_sq_norm(X))[:, None]


def visited_cells(U: np.ndarray, P: np.ndarray, reach: float) -> np.ndarray:
    """(vectors x pivots) mask: the cell of the nearest pivot, and those whose border is within ``reach``."""
    far = np.maximum(2.0 - 2.0 * U @ P.T, 0.0)  # squared distances
    own = far.argmin(axis=1)
    apart = np.sqrt(np.maximum(2.0 - 2.0 * P @ P.T, 0.0))[own]
    near = far - far[np.arange(len(U)), own][:, None] <= 2 * apart * reach + DOUBT if reach >= 0 else np.zeros(far.shape, bool)
    near[np.arange(len(U)), own] = True
    return near


def _unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of each pair the same number, the smallest among them."""
    while True:
        a, b = group[a], group[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def linking_pairs(ids: np.ndarray, X: np.ndarray, limit: float, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all vectors which closeness connects, one for each vector at most.

    With a mask ``among``, only pairs of a vector in it and one outside it count.
    """
    norm = np.sqrt(blocks.seq_sq_norm(X))
    U = (X / norm[:, None]).astype(np.float32)
    doubt = 2e-7 * (X.shape[1] + 8)  # more than the rounding error of the matrix product
    group = np.arange(len(ids))
    rows = group.copy() if among is None else np.flatnonzero(among)
    others = rows if among is None else np.flatnonzero(~among)
    left, right = U[rows], U[others]
    for start in range(0, len(rows), STEP_ROWS):
        after = start if among is None else 0  # earlier rows have met these already
        cosine = left[start : start + STEP_ROWS] @ right[after:].T
        i, j = np.nonzero(cosine >= 1.0 - limit - doubt)
        sure = cosine[i, j] >= 1.0 - limit + doubt
        i, j = rows[i + start], others[j + after]
        _unite(group, i[sure], j[sure])
        i, j = i[~sure], j[~sure]
        for at in range(0, len(i), blocks.PAIR_CHUNK):
            a, b = i[at : at + blocks.PAIR_CHUNK], j[at : at + blocks.PAIR_CHUNK]
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
            close = blocks.exact_distance("cosine", X[a], X[b], norm[a], norm[b]) <= limit
            _unite(group, a[close], b[close])
    linked = np.flatnonzero(group != np.arange(len(ids)))
    return ids[linked], ids[group[linked]]


def close_links(rows: DataFrame, *, vec_col: str, dim: int, limit: float, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links (a, b) between ids of ``rows`` (id and usable, non-zero vector) within cosine distance ``limit``.

    Not all close pairs are listed, but two rows are connected by the links
    exactly if they are connected by close pairs.
    """
    P = _pivots(rows, vec_col, dim, pivots)
    visits = in_cells(rows, P, vec_col=vec_col, dim=dim, reach=math.sqrt(2 * limit), later=True)
    dealt = write_version(visits, fresh_path(rows.sparkSession, "cells"))
    count = lambda which: F.ceil(F.count(F.when(which, 1)) / block_rows).cast("int")
    sizes = dealt.groupBy("cell").agg(count(F.col("member")).alias("n"), count(~F.col("member")).alias("more")).where("n > 0")
    # The blocks of members come first, then those of visitors.  These meet members only.
    placed = dealt.join(F.broadcast(sizes), "cell")
    visitor = F.col("n") + F.pmod(F.xxhash64("id"), F.greatest("more", F.lit(1))).cast("int")
    placed = placed.withColumn("mine", F.when(F.col("member"), _block("id")).otherwise(visitor))
    met = F.when(F.col("member"), F.col("n") + F.col("more")).otherwise(F.col("n"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    placed = placed.withColumn("first", F.least("mine", "other")).withColumn("second", F.greatest("mine", "other"))

    def link(table: pa.Table) -> pa.Table:
        X, _ = blocks.vectors_from_arrow(table.column(vec_col), dim)
        mine, first, second = (table.column(c).to_numpy() for c in ("mine", "first", "second"))
        a, b = linking_pairs(table.column("id").to_numpy(), X, limit, None if first[0] == second[0] else mine == first)
        return pa.table({"a": a, "b": b})

    keys = ["cell", "first", "second"]
    return placed.select(*keys, "mine", "id", vec_col).groupBy(*keys).applyInArrow(link, "a bigint, b bigint")


def _pivots(rows: DataFrame, vec_col: str, dim: int, pivots: int) -> np.ndarray:
    """Unit vectors of some rows that lie far apart; any do, as they set the cost and not the result.

    Each is the candidate farthest from those before it.  Two pivots in one
    clump would make most of the clump visit both cells.
    """
    drawn = rows.orderBy(F.xxhash64("id")).limit(CANDIDATES * pivots).select(vec_col).collect()
    U = _unit(np.array([r[0] for r in drawn], dtype=np.float64).reshape(-1, dim))
    chosen, cosine = [0][: len(U)], np.full(len(U), -np.inf)
    while len(chosen) < min(pivots, len(U)):
        cosine = np.maximum(cosine, U @ U[chosen[-1]])
        chosen.append(int(cosine.argmin()))
    return U[chosen]


def _blocks(dealt: DataFrame, block_rows: int) -> DataFrame:
    """The number of blocks (``n``) of each cell: a row per pivot."""
    return dealt.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("n"))


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col("n")).cast("int")


def in_cells(rows: DataFrame, P: np.ndarray, *, vec_col: str, dim: int, reach: float, later: bool = False) -> DataFrame:
    """(cell, member, id, vector) for each cell that a row visits; with a negative ``reach``, for its own cell only.

    ``member`` marks the row's own cell.  With ``later`` it visits no cell before that one.
    """
    ship_package(rows.sparkSession)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            X, _ = blocks.vectors_from_arrow(batch.column(vec_col), dim)
            U = _unit(X)
            row, cell = np.nonzero(visited_cells(U, P, reach)) if len(X) else np.zeros((2, 0), np.int64)
            own = visited_cells(U, P, -1.0).argmax(axis=1)[row] if len(X) else cell
            if later:
                row, cell, own = row[cell >= own], cell[cell >= own], own[cell >= own]
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(cell == own), *taken.columns], names=["cell", "member", "id", vec_col])

    kind = rows.schema[vec_col].dataType.simpleString()
    return rows.select("id", vec_col).mapInArrow(deal, f"cell int, member boolean, id bigint, {vec_col} {kind}")


def first_close(rows: DataFrame, marked: DataFrame, *, vec_col: str, dim: int, limit: float, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(id, close_id) for each of ``rows`` that is within ``limit`` of a row of ``marked``: the smallest id of these.

    Both tables have an id and a usable, non-zero vector.  A row waits in its own
    cell, cut into blocks; a marked one visits all blocks of the cells in reach.
    """
    spark = rows.sparkSession
    P = _pivots(rows, vec_col, dim, pivots)
    waiting = write_version(in_cells(rows, P, vec_col=vec_col, dim=dim, reach=-1.0), fresh_path(spark, "cells"))
    once = marked.groupBy(vec_col).agg(F.min("id").alias("id"))
    sizes = F.broadcast(_blocks(waiting, block_rows))
    left = waiting.join(sizes, "cell").select("cell", _block("id").alias("block"), "id", vec_col)
    right = in_cells(once, P, vec_col=vec_col, dim=dim, reach=math.sqrt(2 * limit)).join(sizes, "cell")
    right = right.select("cell", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"), "id", vec_col)

    def match(table: pa.Table, marks: pa.Table) -> pa.Table:
        (X, _), (M, _) = (blocks.vectors_from_arrow(t.column(vec_col), dim) for t in (table, marks))
        ids, best = marks.column("id").to_numpy(), np.full(len(X), np.iinfo(np.int64).max)
        norm, mark_norm = np.sqrt(blocks.seq_sq_norm(X)), np.sqrt(blocks.seq_sq_norm(M))
        for start in range(0, len(M) if len(X) else 0, STEP_ROWS):
            part = slice(start, start + STEP_ROWS)
            i, j = np.nonzero(1.0 - (X / norm[:, None]) @ (M[part] / mark_norm[part, None]).T <= limit + DOUBT)
            j += start
            near = blocks.exact_distance("cosine", X[i], M[j], norm[i], mark_norm[j]) <= limit
            np.minimum.at(best, i[near], ids[j[near]])
        found = best < np.iinfo(np.int64).max
        return pa.table({"id": table.column("id").to_numpy()[found], "close_id": best[found]})

    met = left.groupBy("cell", "block").cogroup(right.groupBy("cell", "block")).applyInArrow(match, "id bigint, close_id bigint")
    return met.groupBy("id").agg(F.min("close_id").alias("close_id"))


def close_groups(df: DataFrame, *, vec_col: str, dim: int, limit: float, **how: int) -> DataFrame:
    """(id, group_id, group_size) for every row with a usable vector: all that are connected by distances up to ``limit``.

    ``group_id`` is the smallest id of the group.  Rows without a close
    neighbour are groups of their own.  Equal vectors are compared once.
    """
    spark = df.sparkSession
    usable = V.with_vector_ok(df.select("id", vec_col), vec_col, dim, "_ok", nonzero=True).where("_ok").drop("_ok")
    distinct = write_version(usable.groupBy(vec_col).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), fresh_path(spark, "vectors"))
    groups = connected_components(close_links(distinct, vec_col=vec_col, dim=dim, limit=limit, **how))
    found = distinct.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("group_id", F.coalesce("component", "id"))
    sizes = found.where("component is not null").groupBy("component").agg(F.sum("n").alias("size"))
    found = write_version(found.join(sizes, "component", "left").select("id", vec_col, "n", "group_id", F.coalesce("size", "n").alias("group_size")), fresh_path(spark, "groups"))
    repeated = found.where("n > 1").select(vec_col, "group_id", "group_size")
    copies = usable.join(repeated, vec_col).select("id", "group_id", "group_size")
    return found.where("n = 1").select("id", "group_id", "group_size").unionByName(copies)

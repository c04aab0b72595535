"""Exact top-k search of a table of queries against a table of candidates.

This is the table-scale form of nearest-neighbour search.  Spark partitions the
candidate table; each task compares its rows with the queries as one matrix
product (NumPy, over Arrow batches), keeps a running top-k per query for the
whole partition, and emits at most ``k`` rows per query.  A window on
``query_id`` then merges the partial lists, so only ``k x partitions`` rows per
query ever cross the shuffle.

Queries reach the tasks in one of two ways:

* **broadcast**: when the query vectors fit under ``broadcast_bytes`` (checked by
  counting them first), they are shipped to every task once and the candidate
  table is scanned in place, with no shuffle of the candidates;
* **blocked**: otherwise both sides are hashed into blocks of bounded size and
  every (query block, candidate block) pair meets in one cogroup task.  Memory
  per task stays bounded however large either table grows, and no group holds
  more than one block of either side.

Distances of the finalists are recomputed in the canonical order of
``quiver.functions.vectors`` so results are bit-identical to the column
expressions.  Ties break on the smaller candidate id.  Candidates whose vector
is unusable get a null distance and rank after every usable one (they are
only returned when ``include_invalid`` is set, as plain exact search does).

Optional per-query filters (exact category match and a price range) are
evaluated inside the task, so filtered search needs no extra join.  A batch is
parted by category and price, and a query meets only the parts that its filters
reach.  A large batch is also parted by place: its
rows lie about the nearest of some pivots, and a part meets only the queries to
which, by the triangle inequality, it may bring a nearer candidate.

Index searches use the same engine with a *probe*: candidates carry a group
(an inverted list, a tree leaf, a cell) and a probe function assigns each query
the groups it searches.  Every task works the probes out itself, then ranks
each group only against the queries probing it: by matrix product for large
groups, by an exact pair list for small ones.  Beyond the broadcast bound the
probes are computed over the query table and groups meet their queries in a
bounded cogroup.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quiver.runtime import ship_package

PARTIAL_SCHEMA = "query_id long, id long, distance double, k int"

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Rows of a group that one cogroup task takes.
DEFAULT_BLOCK_ROWS = 200_000
# Rows of the candidate side per cogroup task in the blocked plan.  Each block
# takes a copy of all queries and returns k rows for each, so few large ones move less.
PAIRED_BLOCK_ROWS = 1_000_000
# Queries for which a batch's blocks are ranked at once, before a user searcher is asked.
QUERY_CHUNK = 256
# Pairs of a candidate and a query compared at once; bounds the distance matrix in memory.
MATRIX_PAIRS = 2_560_000


# ---------------------------------------------------------------------------
# Arrow / NumPy helpers


def vectors_from_arrow(arr: pa.Array | pa.ChunkedArray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """(matrix n x dim in float64, mask of rows with exactly ``dim`` finite elements)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks() if arr.num_chunks else pa.array([], arr.type)
    n = len(arr)
    lengths = pc.fill_null(pc.list_value_length(arr), -1).to_numpy(zero_copy_only=False)
    ok = lengths == dim
    X = np.zeros((n, dim), dtype=np.float64)
    if ok.any():
        sel = arr.filter(pa.array(ok))
        flat = pc.list_flatten(sel).to_numpy(zero_copy_only=False).astype(np.float64)
        X[ok] = flat.reshape(-1, dim)
    ok &= np.isfinite(X).all(axis=1)
    X[~ok] = 0.0
    return X, ok


def seq_dot(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    """Row-wise dot products summed left to right, as the column expressions do."""
    acc = A[:, 0] * B[:, 0]
    for i in range(1, A.shape[1]):
        acc = acc + A[:, i] * B[:, i]
    return acc


def seq_sq_norm(A: np.ndarray) -> np.ndarray:
    return seq_dot(A, A)


def seq_sq_l2(A: np.ndarray, B: np.ndarray) -> np.ndarray:
    D = A - B
    return seq_dot(D, D)


def exact_distance(metric: str, X: np.ndarray, Q: np.ndarray, xnorm: np.ndarray, qnorm: np.ndarray) -> np.ndarray:
    """Canonical distances of row-paired X and Q."""
    if metric == "cosine":
        # Cosine distance lies in [0, 2]; rounding can step just outside.
        return np.clip(1.0 - seq_dot(X, Q) / (xnorm * qnorm), 0.0, 2.0)
    return np.sqrt(seq_sq_l2(X, Q))


def keep_topk(rows: np.ndarray, ids: np.ndarray, dist: np.ndarray, kq: np.ndarray):
    """Keep, per query row, the ``kq[row]`` smallest (distance, id); inf means null distance."""
    order = np.lexsort((ids, dist, rows))
    rows, ids, dist = rows[order], ids[order], dist[order]
    # A candidate reached twice (through two index groups) has the same exact
    # distance, so its copies sit next to each other: keep one.
    if len(rows) > 1:
        fresh = np.ones(len(rows), dtype=bool)
        fresh[1:] = (rows[1:] != rows[:-1]) | (ids[1:] != ids[:-1])
        rows, ids, dist = rows[fresh], ids[fresh], dist[fresh]
    first = np.searchsorted(rows, rows, side="left")
    rank = np.arange(len(rows)) - first
    keep = rank < kq[rows]
    return rows[keep], ids[keep], dist[keep]


# ---------------------------------------------------------------------------
# The query side


@dataclass
class QueryBlock:
    """Queries held as arrays: ids, vectors, norms, k and optional filters."""

    qid: np.ndarray
    Q: np.ndarray
    qnorm: np.ndarray
    k: np.ndarray
    cat_code: np.ndarray | None = None  # code of the wanted category; -1 means no filter
    cat_dict: dict | None = None  # category text -> code, over the queries' categories
    min_price: np.ndarray | None = None
    max_price: np.ndarray | None = None
    min_set: np.ndarray | None = None  # False where the request has no lower bound
    max_set: np.ndarray | None = None
    at: np.ndarray | None = None  # when each query was asked, if candidates have lifetimes
    barred: Callable[[_Candidates, np.ndarray], np.ndarray] | None = None  # mask of candidates that some queries must not get
    aux: np.ndarray | None = None  # optional per-query number for a probe function (column "_aux")

    @property
    def size(self) -> int:
        return len(self.qid)

    def subset(self, rows: np.ndarray) -> QueryBlock:
        sub = QueryBlock(self.qid[rows], self.Q[rows], self.qnorm[rows], self.k[rows])
        if self.aux is not None:
            sub.aux = self.aux[rows]
        if self.cat_code is not None:
            sub.cat_code = self.cat_code[rows]
            sub.cat_dict = self.cat_dict
            sub.min_price, sub.max_price = self.min_price[rows], self.max_price[rows]
            sub.min_set, sub.max_set = self.min_set[rows], self.max_set[rows]
        if self.at is not None:
            sub.at = self.at[rows]
        return sub


def query_block_from_arrow(t: pa.Table, dim: int, metric: str, default_k: int | None, filtered: bool) -> QueryBlock:
    qid = t.column("query_id").to_numpy(zero_copy_only=False).astype(np.int64)
    Q, ok = vectors_from_arrow(t.column("vector"), dim)
    qnorm = np.sqrt(seq_sq_norm(Q)) if dim else np.zeros(len(qid))
    if metric == "cosine":
        ok &= qnorm > 0
    if default_k is not None:
        k = np.full(len(qid), default_k, dtype=np.int64)
    else:
        k = pc.fill_null(t.column("k"), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    keep = ok & (k > 0)
    qb = QueryBlock(qid[keep], Q[keep], qnorm[keep], k[keep])
    if "_aux" in t.column_names:
        qb.aux = pc.fill_null(t.column("_aux").cast(pa.float64()), float("inf")).to_numpy(zero_copy_only=False)[keep]
    if "at" in t.column_names:
        qb.at = t.column("at").to_numpy(zero_copy_only=False)[keep]
    if filtered:
        cat = np.array(t.column("category").to_pylist(), dtype=object)
        lo = pc.fill_null(t.column("min_price").cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
        hi = pc.fill_null(t.column("max_price").cast(pa.float64()), float("nan")).to_numpy(zero_copy_only=False)
        lo_null = t.column("min_price").is_null().to_numpy(zero_copy_only=False)
        hi_null = t.column("max_price").is_null().to_numpy(zero_copy_only=False)
        # A NaN bound is not a null bound; keep "no bound" as its own flag.
        cat = cat[keep]
        qb.cat_dict = {v: i for i, v in enumerate(sorted({c for c in cat if c is not None}))}
        qb.cat_code = np.array([-1 if c is None else qb.cat_dict[c] for c in cat], dtype=np.int64)
        qb.min_price = np.where(lo_null, np.nan, lo)[keep]
        qb.max_price = np.where(hi_null, np.nan, hi)[keep]
        qb.min_set = ~lo_null[keep]
        qb.max_set = ~hi_null[keep]
    return qb


# ---------------------------------------------------------------------------
# One task: a stream of candidate batches against a set of queries


class _Candidates:
    def __init__(self, batch: pa.RecordBatch | pa.Table, vec_col: str, id_col: str, dim: int, metric: str,
                 filtered: bool, qb: QueryBlock):
        self.ids = batch.column(id_col).to_numpy(zero_copy_only=False).astype(np.int64)
        self.X, self.ok = vectors_from_arrow(batch.column(vec_col), dim)
        self.norm = np.sqrt(seq_sq_norm(self.X))
        if metric == "cosine":
            self.ok &= self.norm > 0
        self.filtered = filtered
        self.batch = batch
        self.group = None
        if filtered:
            # Exact text match: case, spaces and Unicode form all count.
            self.cat_code = pc.fill_null(pc.index_in(batch.column("category"), pa.array(list(qb.cat_dict), pa.string())), -2).to_numpy(zero_copy_only=False)
            price = batch.column("price")
            self.price_null = price.is_null().to_numpy(zero_copy_only=False)
            self.price = pc.fill_null(price.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False)
        self.life = None
        if qb.at is not None:
            self.life = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("born", "gone")])

    def subset(self, rows: np.ndarray | slice) -> _Candidates:
        sub = object.__new__(_Candidates)
        sub.ids, sub.X, sub.ok, sub.norm = self.ids[rows], self.X[rows], self.ok[rows], self.norm[rows]
        sub.filtered, sub.group = self.filtered, None
        sub.life = None if self.life is None else self.life[:, rows]
        if self.filtered:
            sub.cat_code, sub.price, sub.price_null = self.cat_code[rows], self.price[rows], self.price_null[rows]
        return sub


def _filter_mask(c: _Candidates, qb: QueryBlock, sl: np.ndarray) -> np.ndarray:
    """(queries x candidates) mask of rows passing the filters of each query at ``sl``.

    Category must match exactly.  A null price fails any set bound; a NaN price
    passes a lower bound and fails an upper bound (NaN sorts above all numbers).
    """
    m, n = len(sl), len(c.ids)
    mask = np.ones((m, n), dtype=bool)
    qc = qb.cat_code[sl]
    mask &= (qc[:, None] < 0) | (c.cat_code[None, :] == qc[:, None])
    nan_price = np.isnan(c.price) & ~c.price_null
    lo, hi = qb.min_price[sl], qb.max_price[sl]
    lo_set, hi_set = qb.min_set[sl], qb.max_set[sl]
    if lo_set.any():
        with np.errstate(invalid="ignore"):
            ge = (c.price[None, :] >= lo[:, None]) | nan_price[None, :]
        ge &= ~c.price_null[None, :]
        mask &= np.where(lo_set[:, None], ge, True)
    if hi_set.any():
        with np.errstate(invalid="ignore"):
            le = (c.price[None, :] <= hi[:, None]) & ~nan_price[None, :]
        le &= ~c.price_null[None, :]
        mask &= np.where(hi_set[:, None], le, True)
    if qb.at is not None:
        at = qb.at[sl][:, None]
        mask &= (c.life[0] <= at) & (at < c.life[1])
    if qb.barred is not None:
        mask &= ~qb.barred(c, sl)
    return mask


class Nearest:
    """The nearest candidates found so far for each query, at most ``k``, and the k-th distance once there are as many."""

    def __init__(self, k: np.ndarray):
        self.pivots: Pivots | None = None
        self.k, self.n = k, np.zeros(len(k), np.int64)
        self.kth = np.full(len(k), np.inf)
        self._make_room(np.minimum(k, 32))

    def _make_room(self, room: np.ndarray) -> None:
        self.room, self.at = room, np.cumsum(room) - room
        self.ids, self.dist = np.zeros(int(room.sum()), np.int64), np.zeros(int(room.sum()))

    def _places(self, rows: np.ndarray) -> np.ndarray:
        n = self.n[rows]
        return np.repeat(self.at[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, id, distance; inf = null), by query and rank."""
        rows = np.arange(len(self.k))
        at = self._places(rows)
        return np.repeat(rows, self.n), self.ids[at], self.dist[at]

    def add(self, rows: np.ndarray, ids: np.ndarray, dist: np.ndarray) -> None:
        near = ~(dist > self.kth[rows])
        rows, ids, dist = rows[near], ids[near], dist[near]
        if not len(rows):
            return
        touched = np.unique(rows)
        old = self._places(touched)
        rows, ids, dist = keep_topk(
            np.concatenate([np.repeat(touched, self.n[touched]), rows]), np.concatenate([self.ids[old], ids]),
            np.concatenate([self.dist[old], dist]), self.k,
        )
        n = np.searchsorted(rows, touched, side="right") - np.searchsorted(rows, touched, side="left")
        if (n > self.room[touched]).any():
            _, all_ids, all_dist = self.found()
            self._make_room(np.minimum(self.k, 2 * max(int(n.max()), int(self.room.max()))))
            at = self._places(np.arange(len(self.k)))
            self.ids[at], self.dist[at] = all_ids, all_dist
        self.n[touched] = n
        at = self._places(touched)
        self.ids[at], self.dist[at] = ids, dist
        full = touched[n == self.k[touched]]
        self.kth[full] = self.dist[self.at[full] + self.k[full] - 1]


class Pivots:
    """Points among the queries, and how far each query is from them.  Any points do: they set the cost and not the result."""

    def __init__(self, qb: QueryBlock, metric: str):
        self.metric = metric
        Q = self._scaled(qb.Q, qb.qnorm)
        wanted = max(1, min(PIVOTS, PIVOT_DISTANCES // qb.size))
        drawn = Q[:: max(1, len(Q) // (PIVOT_DRAWS * wanted))]
        drawn = drawn[np.isfinite(seq_sq_norm(drawn))]
        self.P = self._centres(drawn, wanted) if len(drawn) else np.zeros((1, Q.shape[1]))
        self.norm = np.sqrt(seq_sq_norm(self.P))
        self.apart = np.empty((len(self.P), len(Q)), np.float32)  # NaN where unknown
        for start in range(0, len(Q), PIVOT_ROWS):
            self.apart[:, start : start + PIVOT_ROWS] = self._distances(Q[start : start + PIVOT_ROWS]).T

    def _scaled(self, X: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """Vectors whose distances obey the triangle inequality; for cosine distance, unit vectors."""
        return X / norm[:, None] if self.metric == "cosine" else X

    def _distances(self, X: np.ndarray) -> np.ndarray:
        with np.errstate(all="ignore"):
            far = np.sqrt(np.maximum(seq_sq_norm(X)[:, None] + self.norm**2 - 2.0 * X @ self.P.T, 0.0)).astype(np.float32)
        return np.where(np.isfinite(far), far, np.nan)

    @staticmethod
    def _centres(X: np.ndarray, wanted: int) -> np.ndarray:
        """Centres of the clumps of some points: each start is drawn by its distance to those before."""
        rng, chosen, far = np.random.default_rng(0), [0], np.full(len(X), np.inf)
        while len(chosen) < wanted:
            with np.errstate(over="ignore"):
                far = np.minimum(far, np.minimum(seq_sq_l2(X, X[chosen[-1:]]), np.finfo(float).max))
            if not far.any():
                break
            weight = far / far.max()
            chosen.append(int(rng.choice(len(X), p=weight / weight.sum())))
        P = X[chosen]
        for _ in range(3):
            nearest = np.argmin(seq_sq_norm(P) - 2.0 * X @ P.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            found, first, n = np.unique(nearest[order], return_index=True, return_counts=True)
            P = np.add.reduceat(X[order] / np.repeat(n, n)[:, None], first, axis=0)
        return P

    def parts(self, c: _Candidates) -> list[tuple[int, float, float, float, _Candidates]]:
        """(pivot, least and largest distance from it, rounding error, rows): the usable candidates by nearest pivot and distance."""
        usable = np.flatnonzero(c.ok)
        far = self._distances(self._scaled(c.X[usable], c.norm[usable]))
        far = np.where(np.isnan(far), np.inf, far)
        pivot = np.argmin(far, axis=1)
        far = far[np.arange(len(usable)), pivot]
        order = np.lexsort((far, pivot))
        pivot, far, usable = pivot[order], far[order], usable[order]
        at = np.arange(len(usable)) - np.searchsorted(pivot, pivot)
        starts = np.flatnonzero(at % PART_ROWS == 0)
        parts = []
        for first, end in zip(starts, np.append(starts[1:], len(usable))):
            p, rows = int(pivot[first]), c.subset(usable[first:end])
            error = PIVOT_ERROR * (2.0 if self.metric == "cosine" else self.norm[p] + rows.norm.max())
            parts.append((p, float(far[first]), float(far[end - 1]), error, rows))
        return parts

    def reach(self, qb: QueryBlock, rows: np.ndarray, kth: np.ndarray) -> np.ndarray:
        """The largest distance at which a candidate may still be among the nearest of each query."""
        if self.metric == "cosine":
            return np.sqrt(2.0 * kth) + PIVOT_ERROR
        return kth + PIVOT_ERROR * qb.qnorm[rows]


def _ranked_vectors(c: _Candidates, at: np.ndarray, metric: str) -> np.ndarray:
    """The candidates at ``at`` as :func:`_ranking_values` multiplies them."""
    if metric == "cosine":
        return (c.X[at] / c.norm[at, None]).astype(np.float32)
    return np.column_stack([c.X[at], seq_sq_norm(c.X[at])])


def _ranking_values(qb: QueryBlock, part: np.ndarray, X: np.ndarray, metric: str, best: Nearest, out: np.ndarray):
    """(queries x candidates) values that rank as the distances do, each query's k-th so far on that scale, and the rounding error."""
    Q, kth = qb.Q[part], best.kth[part]
    if metric == "cosine":
        tol = 1e-5
        return np.matmul((-Q / qb.qnorm[part, None]).astype(np.float32), X.T, out=out), kth - 1.0 + tol, tol
    squares = seq_sq_norm(Q)
    tol = 1e-9 * (1.0 + float(squares.max()) + float(X[:, -1].max()))
    return np.matmul(np.column_stack([-2.0 * Q, np.ones(len(Q))]), X.T, out=out), kth * kth - squares + tol, tol


def _compare(
    c: _Candidates, qb: QueryBlock, metric: str, best: Nearest, include_invalid: bool, exclude_self: bool,
    rows: np.ndarray | None = None,
) -> None:
    """Compare a batch with all queries, or with those at ``rows``, and keep what is nearer than their k-th so far.

    A matrix product gives each pair a ranking value within a rounding error of
    the exact distance.  Only pairs that reach the k-th distance by more or less
    than that error are scored exactly, ties included, so the answer is exact.
    """
    valid = np.flatnonzero(c.ok)
    invalid = np.flatnonzero(~c.ok) if include_invalid else valid[:0]
    invalid = invalid[np.argsort(c.ids[invalid], kind="stable")]
    if metric == "euclidean":
        valid = valid[np.isfinite(seq_sq_norm(c.X[valid]))]
    X = _ranked_vectors(c, valid, metric)
    rows = np.arange(qb.size) if rows is None else rows
    step = max(1, MATRIX_PAIRS // max(1, len(c.ids)))
    values = np.empty((min(step, len(rows)), len(valid)), X.dtype)
    for start in range(0, len(rows), step):
        part = rows[start : start + step]
        if len(valid):
            approx, limit, tol = _ranking_values(qb, part, X, metric, best, values[: len(part)])
            _limit_open(c, qb, part, valid, approx, limit, np.flatnonzero(~np.isfinite(best.kth[part])), tol, exclude_self)
            limit = np.minimum(limit, np.finfo(X.dtype).max).astype(X.dtype)
            near = np.flatnonzero(approx.min(axis=1) <= limit)
            pairs = np.flatnonzero(approx[near] <= limit[near, None])
            _score(c, qb, metric, best, valid[pairs % len(valid)], part[near[pairs // len(valid)]], exclude_self)
        short = part[~np.isfinite(best.kth[part])]
        if len(invalid) and len(short):
            free = _filter_mask(c, qb, short)[:, invalid] if c.filtered else np.ones((len(short), len(invalid)), bool)
            if exclude_self:
                free &= c.ids[invalid][None, :] != qb.qid[short][:, None]
            r, at = np.nonzero(free & (np.cumsum(free, axis=1) <= qb.k[short][:, None]))
            best.add(short[r], c.ids[invalid][at], np.full(len(r), np.inf))


def _compare_near(
    c: _Candidates, qb: QueryBlock, metric: str, best: Nearest, include_invalid: bool, exclude_self: bool,
    rows: np.ndarray | None = None,
) -> None:
    """As :func:`_compare`, but each part of a large batch meets only the queries to which it may bring a nearer candidate.

    Nothing in a part is nearer to a query than their distances from the part's
    pivot differ.  Queries without a k-th distance meet the parts about their
    own pivot first.
    """
    if len(c.ids) * (qb.size if rows is None else len(rows)) < PARTED_PAIRS or qb.barred is not None:
        return _compare(c, qb, metric, best, include_invalid, exclude_self, rows)
    best.pivots = best.pivots or Pivots(qb, metric)
    apart, rows = best.pivots.apart if rows is None else best.pivots.apart[:, rows], np.arange(qb.size) if rows is None else rows
    parts = best.pivots.parts(c)
    home = np.full(len(rows), -1)
    open_ = np.flatnonzero(~np.isfinite(best.kth[rows]))
    if parts and len(open_):
        present = np.unique([p for p, *_ in parts])
        home[open_] = present[np.argmin(apart[np.ix_(present, open_)], axis=0)]
    for p, _, _, _, part in parts if len(open_) else ():
        if (at_home := home == p).any():
            _compare(part, qb, metric, best, False, exclude_self, rows[at_home])
    reach = best.pivots.reach(qb, rows, best.kth[rows]).astype(np.float32)
    for p, least, most, error, part in parts:
        beyond = (apart[p] - reach > most + error) | (apart[p] + reach < least - error)
        if not (skipped := beyond | (home == p)).all():
            _compare(part, qb, metric, best, False, exclude_self, rows[~skipped])
    if include_invalid and not c.ok.all():
        _compare(c.subset(np.flatnonzero(~c.ok)), qb, metric, best, True, exclude_self, rows)


def _queries_by_category(qb: QueryBlock) -> list[tuple[int, np.ndarray]]:
    """(code, query rows) for each wanted category; the code of queries that take any is -1."""
    order = np.argsort(qb.cat_code, kind="stable")
    starts = np.flatnonzero(np.diff(qb.cat_code[order], prepend=-2))
    return [(int(qb.cat_code[rows[0]]), rows) for rows in np.split(order, starts[1:])]


def _compare_fitting(
    c: _Candidates, qb: QueryBlock, by_category: list[tuple[int, np.ndarray]], metric: str, best: Nearest, include_invalid: bool,
    exclude_self: bool,
) -> None:
    """Compare a batch with all queries, each with the rows of its category and about its price range only."""
    order = np.argsort(c.cat_code, kind="stable")
    codes = c.cat_code[order]
    for code, rows in by_category:
        fitting = c if code < 0 else c.subset(order[np.searchsorted(codes, code) : np.searchsorted(codes, code, side="right")])
        for part, some in _price_parts(fitting, qb, rows):
            _compare_near(part, qb, metric, best, include_invalid, exclude_self, some)


def _price_parts(c: _Candidates, qb: QueryBlock, rows: np.ndarray) -> Iterator[tuple[_Candidates, np.ndarray]]:
    """(candidates, query rows) that together hold every pair whose price fits; few pairs stay as they are."""
    n = len(c.ids)
    if n * len(rows) < PRICE_PAIRS:
        if n:
            yield c, rows
        return
    order = np.lexsort((c.price, c.price_null))  # numbers, then NaN, then nulls
    c = c.subset(order)
    prices = c.price[: n - int(c.price_null.sum())]
    low, high = qb.min_set[rows], qb.max_set[rows]
    first = np.where(low, np.searchsorted(prices, qb.min_price[rows]), 0)
    last = np.where(high, np.searchsorted(prices, qb.max_price[rows], side="right"), np.where(low, len(prices), n))
    rows, first, last = rows[first < last], first[first < last], last[first < last]
    width = -(-n // PRICE_PARTS)
    part = first // width * PRICE_PARTS + (last - 1) // width
    for p in np.unique(part):
        at = part == p
        yield c.subset(slice(first[at].min(), last[at].max())), rows[at]


def _limit_open(c, qb, part, valid, approx, limit, still_open, tol, exclude_self) -> None:
    """For queries with fewer than k candidates so far, the limit is the k-th ranking value of this batch."""
    if c.filtered:
        masked = np.arange(len(part)) if qb.barred is not None else still_open
        if len(masked):
            approx[masked] = np.where(_filter_mask(c, qb, part[masked])[:, valid], approx[masked], np.inf)
    if not len(still_open):
        return
    limit[still_open] = np.inf
    wanted = qb.k[part[still_open]] + int(exclude_self)
    fitting = np.isfinite(approx[still_open]).sum(axis=1) if c.filtered else len(valid)
    more = fitting > wanted
    if more.any():
        at = wanted[more] - 1
        ordered = np.partition(approx[still_open[more]], np.unique(at), axis=1)
        limit[still_open[more]] = np.take_along_axis(ordered, at[:, None], axis=1)[:, 0] + 2 * tol


def _score(c: _Candidates, qb: QueryBlock, metric: str, best: Nearest, ci: np.ndarray, qi: np.ndarray, exclude_self: bool) -> None:
    """Score the pairs of a candidate and a query exactly, and keep the nearest that pass the query's filters."""
    for start in range(0, len(ci), PAIR_CHUNK):
        cs, qs = ci[start : start + PAIR_CHUNK], qi[start : start + PAIR_CHUNK]
        keep = np.ones(len(cs), dtype=bool)
        if exclude_self:
            keep &= c.ids[cs] != qb.qid[qs]
        if c.filtered:
            keep &= _pair_filter(c, qb, cs, qs)
        cs, qs = cs[keep], qs[keep]
        best.add(qs, c.ids[cs], exact_distance(metric, c.X[cs], qb.Q[qs], c.norm[cs], qb.qnorm[qs]))


# From so many pairs on, a batch is parted by place.
PARTED_PAIRS = 16_000_000
PIVOTS = 128
PIVOT_DISTANCES = 1 << 24  # most distances of queries from pivots that a task keeps
PIVOT_DRAWS = 32  # queries looked at for each pivot
PIVOT_ROWS = 16_384  # queries whose distances are worked out at once
PIVOT_ERROR = 1e-6  # more than the rounding error of such distances, for vectors of length 1
PART_ROWS = 512
# Queries from which on batches are joined to so many rows, so that their parts are worth a matrix product.
MANY_QUERIES = 4096
JOINED_ROWS = 40_000
# Pairs scored at once; bounds the gathered vectors in memory.
PAIR_CHUNK = 262_144
# From so many pairs on, queries meet only the candidates about their price range, in steps of a batch's PRICE_PARTS.
PRICE_PAIRS = 4_000_000
PRICE_PARTS = 8
# Blocks of a batch that a user searcher is asked about.
SEARCHER_BLOCKS = 64
# A probed group at least this large on both sides is ranked by matrix product.
BIG_GROUP_ROWS = 16
BIG_GROUP_QUERIES = 16


def _csr(members: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group -> query rows as (sorted group keys, offsets, query rows)."""
    if not members:
        return np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64)
    keys = np.array(sorted(members), dtype=np.int64)
    rows = [np.asarray(members[int(k)]) for k in keys]
    offsets = np.zeros(len(keys) + 1, dtype=np.int64)
    offsets[1:] = np.cumsum([len(x) for x in rows])
    return keys, offsets, np.concatenate(rows) if rows else np.zeros(0, np.int64)


def _compare_groups(c: _Candidates, qb: QueryBlock, groups: np.ndarray, members, metric: str, best: Nearest, exclude_self: bool) -> None:
    """Compare each candidate only with the queries probing its group, and keep the nearest."""
    keys, offsets, qrows_flat = members
    usable = np.nonzero(c.ok)[0]
    if not len(keys) or not len(usable):
        return
    g = groups[usable]
    pos = np.minimum(np.searchsorted(keys, g), len(keys) - 1)
    found = keys[pos] == g
    usable, pos = usable[found], pos[found]
    # Large groups (many rows met by many queries) go through the matrix product.
    gpos, grows = np.unique(pos, return_counts=True)
    gq = offsets[gpos + 1] - offsets[gpos]
    big = (grows >= BIG_GROUP_ROWS) & (gq >= BIG_GROUP_QUERIES)
    for p_ in gpos[big]:
        _compare_near(c.subset(usable[pos == p_]), qb, metric, best, False, exclude_self, qrows_flat[offsets[p_] : offsets[p_ + 1]])
    small = ~np.isin(pos, gpos[big])
    usable, pos = usable[small], pos[small]
    counts = offsets[pos + 1] - offsets[pos]
    before = np.cumsum(counts) - counts
    total = int(counts.sum())
    for start in range(0, total, PAIR_CHUNK):
        pair = np.arange(start, min(start + PAIR_CHUNK, total))
        row = np.searchsorted(before, pair, side="right") - 1
        _score(c, qb, metric, best, usable[row], qrows_flat[offsets[pos[row]] + pair - before[row]], exclude_self)


def _pair_filter(c: _Candidates, qb: QueryBlock, ci: np.ndarray, qi: np.ndarray) -> np.ndarray:
    """The per-request filters of :func:`_filter_mask`, for listed pairs."""
    qc = qb.cat_code[qi]
    ok = (qc < 0) | (c.cat_code[ci] == qc)
    price, null = c.price[ci], c.price_null[ci]
    nan_price = np.isnan(price) & ~null
    with np.errstate(invalid="ignore"):
        ge = ((price >= qb.min_price[qi]) | nan_price) & ~null
        le = (price <= qb.max_price[qi]) & ~nan_price & ~null
    ok &= np.where(qb.min_set[qi], ge, True)
    ok &= np.where(qb.max_set[qi], le, True)
    if qb.at is not None:
        ok &= (c.life[0, ci] <= qb.at[qi]) & (qb.at[qi] < c.life[1, ci])
    return ok


def _emit(qb: QueryBlock, rows: np.ndarray, ids: np.ndarray, dist: np.ndarray) -> pa.RecordBatch:
    distance = pa.array(np.where(np.isinf(dist), 0.0, dist), mask=np.isinf(dist), type=pa.float64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(qb.qid[rows], pa.int64()),
            pa.array(ids, pa.int64()),
            distance,
            pa.array(qb.k[rows].astype(np.int32), pa.int32()),
        ],
        names=["query_id", "id", "distance", "k"],
    )


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``JOINED_ROWS``."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= JOINED_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, n = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def topk_stream(
    batches: Iterator[pa.RecordBatch],
    qb: QueryBlock,
    *,
    vec_col: str,
    id_col: str,
    dim: int,
    metric: str,
    include_invalid: bool,
    exclude_self: bool,
    filtered: bool,
    searcher: Callable | None = None,
    group_col: str | None = None,
    probes: Callable[[QueryBlock], dict] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Running top-k over all batches of one task; yields one batch at the end.

    With ``group_col`` and ``probes``, a candidate is compared only with the
    queries that probe its group: ``probes(qb)`` maps each group to the query
    rows that probe it.
    """
    best = Nearest(qb.k)
    members = _csr(probes(qb)) if probes is not None and qb.size else None
    by_category = _queries_by_category(qb) if filtered and qb.size else []
    for batch in _joined(batches) if qb.size >= MANY_QUERIES and searcher is None and qb.barred is None else batches:
        if batch.num_rows == 0 or qb.size == 0:
            continue
        c = _Candidates(batch, vec_col, id_col, dim, metric, filtered, qb)
        if members is not None:
            groups = batch.column(group_col).to_numpy(zero_copy_only=False).astype(np.int64)
            _compare_groups(c, qb, groups, members, metric, best, exclude_self)
        elif searcher is None and filtered and qb.barred is None:
            _compare_fitting(c, qb, by_category, metric, best, include_invalid, exclude_self)
        elif searcher is None:
            _compare_near(c, qb, metric, best, include_invalid, exclude_self)
        else:
            _ask_searcher(c, qb, metric, searcher, best)
    if best.n.any():
        yield _emit(qb, *best.found())


def _ask_searcher(c: _Candidates, qb: QueryBlock, metric: str, searcher: Callable, best: Nearest) -> None:
    """Ask a user searcher for positions in blocks of the batch, then score them exactly.

    Blocks hold rows that lie close together.  Each query is asked about its
    nearest blocks first, and about none in which nothing is as near as its k-th
    candidate so far, as no position there could change its answer.
    """
    valid = np.nonzero(c.ok)[0]
    if not len(valid):
        return
    centres = c.X[valid[:: max(1, len(valid) // SEARCHER_BLOCKS)]]
    block_of = np.argmin(seq_sq_norm(centres) - 2.0 * c.X[valid] @ centres.T, axis=1)
    order = np.argsort(block_of, kind="stable")
    starts = np.flatnonzero(np.diff(block_of[order], prepend=-1))
    valid = valid[order]
    members = np.split(valid, starts[1:])
    vectors = [c.X[at] for at in members]
    X = _ranked_vectors(c, valid, metric)
    for start in range(0, qb.size, QUERY_CHUNK):
        part = np.arange(start, min(start + QUERY_CHUNK, qb.size))
        approx, limit, tol = _ranking_values(qb, part, X, metric, best, np.empty((len(part), len(valid)), X.dtype))
        shift = 1.0 if metric == "cosine" else seq_sq_norm(qb.Q[part])
        nearest = np.minimum.reduceat(approx, starts, axis=1)
        turns = np.argsort(nearest, axis=1)
        for turn in turns.T:
            open_ = np.flatnonzero(~(nearest[np.arange(len(part)), turn] > limit))
            if not len(open_):
                break
            rows_l, at_l = [], []
            for j, block in zip(part[open_], turn[open_]):
                got = np.asarray(list(searcher(vectors[block], metric, qb.Q[j], int(qb.k[j]))), dtype=np.int64).reshape(-1)
                got = np.unique(got[(got >= 0) & (got < len(members[block]))])
                rows_l.append(np.full(len(got), j, np.int64))
                at_l.append(members[block][got])
            _score(c, qb, metric, best, np.concatenate(at_l), np.concatenate(rows_l), False)
            kth = best.kth[part]
            limit = (kth if metric == "cosine" else kth * kth) - shift + tol


def exact_searcher(block: np.ndarray, metric: str, q: np.ndarray, k: int) -> list[int]:
    """The default searcher: exact ranking of one block by a matrix product.

    It returns every position scoring within rounding of its k-th best, so ties
    at the boundary are all handed back and the exact re-scoring picks among them.
    """
    if metric == "cosine":
        score = -(block @ q) / np.linalg.norm(block, axis=1)
    else:
        score = np.linalg.norm(block - q, axis=1)
    if k >= len(block):
        return list(range(len(block)))
    kth = np.partition(score, k - 1)[k - 1]
    return np.nonzero(score <= kth + 1e-9 * max(1.0, abs(kth)))[0].tolist()


# ---------------------------------------------------------------------------
# The Spark plan


# Most partial top-k rows the merge should take in: every task emits up to
# (queries x k) rows, so a very wide scan is folded into fewer, larger tasks.
# Each task also has to find bounds of its own for every query first, so few large tasks do less work.
PARTIAL_ROWS_BUDGET = 50_000_000


def fit_tasks(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Spread a narrow input over the cores, or fold a wide one so that
    ``tasks x rows_per_task`` stays under the merge budget (no shuffle)."""
    df = spread(df)
    cap = max(df.sparkSession.sparkContext.defaultParallelism, PARTIAL_ROWS_BUDGET // max(rows_per_task, 1))
    if df.rdd.getNumPartitions() > cap:
        return df.coalesce(cap)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Use every core: a table read as fewer partitions than the cluster's
    parallelism (one large file, one row group) is spread round-robin first.
    Inputs that already have enough partitions are left as they are."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def merge_topk(partial: DataFrame, *, may_repeat: bool = False) -> DataFrame:
    """Merge partial top-k lists into the final ranking per query.

    With ``may_repeat`` a candidate may arrive from several tasks (it was in
    several index groups); its copies tie exactly on (distance, id), so a dense
    rank counts it once and the copies are then dropped.
    """
    w = Window.partitionBy("query_id").orderBy(F.asc_nulls_last("distance"), F.asc("id"))
    rank = F.dense_rank() if may_repeat else F.row_number()
    out = (
        partial.withColumn("rank", rank.over(w).cast("int"))
        .where(F.col("rank") <= F.col("k"))
        .select("query_id", "rank", "id", "distance")
    )
    return out.dropDuplicates(["query_id", "id"]) if may_repeat else out


def knn_search(
    candidates: DataFrame,
    queries: DataFrame,
    *,
    vec_col: str,
    dim: int,
    metric: str,
    k: int | None = None,
    id_col: str = "id",
    include_invalid: bool = True,
    exclude_self: bool = False,
    filtered: bool = False,
    searcher: Callable | None = None,
    group_col: str | None = None,
    probes: Callable[[QueryBlock], dict] | None = None,
    may_repeat: bool = False,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    block_rows: int | None = None,
) -> DataFrame:
    """Exact top-k neighbours in ``candidates`` for every row of ``queries``.

    With ``group_col`` and ``probes`` the search is restricted: each query is
    compared only with the candidates in the groups ``probes`` assigns it (see
    :func:`topk_stream`); this is how index searches prune.

    ``queries`` has columns ``query_id`` and ``vector`` (plus ``k`` when
    ``k`` is None, and ``category``, ``min_price``, ``max_price`` when
    ``filtered``).  Queries with an unusable vector or k below 1 return nothing.
    ``candidates`` has ``id_col`` and ``vec_col`` (plus ``category`` and
    ``price`` when filtered).  If ``queries`` has a column ``at`` beside its
    filters, only candidates with ``born <= at < gone`` count.  Returns (query_id, rank, id, distance), at most
    k rows per query, never padded or repeated.
    """
    if metric not in ("cosine", "euclidean"):
        raise ValueError(f"unknown metric {metric!r}")
    spark = candidates.sparkSession
    ship_package(spark)
    qcols = ["query_id", F.col("vector").cast("array<double>").alias("vector")]
    if k is None:
        qcols.append(F.col("k").cast("int").alias("k"))
    if filtered:
        qcols += ["category", F.col("min_price").cast("double"), F.col("max_price").cast("double")]
    lifetimes = filtered and "at" in queries.columns
    if lifetimes:
        qcols.append(F.col("at").cast("long"))
    if "_aux" in queries.columns:
        qcols.append(F.col("_aux").cast("double"))
    q = queries.select(*qcols)
    ccols = [F.col(id_col).cast("long").alias(id_col), vec_col] + (["category", "price"] if filtered else [])
    ccols += ["born", "gone"] if lifetimes else []
    if group_col is not None:
        ccols.append(group_col)
    cands = candidates.select(*ccols)

    n_queries = q.count()
    if n_queries == 0:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    if n_queries * max(dim, 1) * 8 <= broadcast_bytes:
        qb = query_block_from_arrow(q.toArrow(), dim, metric, k, filtered)
        bqb = spark.sparkContext.broadcast(qb)
        opts = dict(
            vec_col=vec_col, id_col=id_col, dim=dim, metric=metric, include_invalid=include_invalid,
            exclude_self=exclude_self, filtered=filtered, searcher=searcher, group_col=group_col, probes=probes,
        )

        def run(batches):
            yield from topk_stream(batches, bqb.value, **opts)

        per_task = int(qb.k.sum()) if qb.size else 0
        scan = fit_tasks(cands, per_task)
        if group_col is not None:
            # Contiguous groups within each task's batches (a local sort, no shuffle).
            scan = scan.sortWithinPartitions(group_col)
        partial = scan.mapInArrow(run, PARTIAL_SCHEMA)
    elif probes is not None:
        # Too many queries to broadcast: work out each query's groups in tasks
        # over the query table, then let groups meet their queries in a cogroup.
        keyed = probe_rows(q, probes, dim=dim, metric=metric, k=k, filtered=filtered, group_col=group_col)
        return grouped_knn_search(
            cands, q.join(keyed, "query_id"), [group_col], vec_col=vec_col, dim=dim, metric=metric, k=k,
            id_col=id_col, filtered=filtered, block_rows=block_rows or DEFAULT_BLOCK_ROWS, exclude_self=exclude_self,
        )
    else:
        partial = _blocked_partial(
            cands, q, vec_col=vec_col, id_col=id_col, dim=dim, metric=metric, k=k,
            include_invalid=include_invalid, exclude_self=exclude_self, filtered=filtered,
            searcher=searcher, n_queries=n_queries, broadcast_bytes=broadcast_bytes, block_rows=block_rows or PAIRED_BLOCK_ROWS,
        )
    return merge_topk(partial, may_repeat=may_repeat)


def _blocked_partial(cands, q, *, vec_col, id_col, dim, metric, k, include_invalid, exclude_self, filtered,
                     searcher, n_queries, broadcast_bytes, block_rows) -> DataFrame:
    """Both sides hashed into bounded blocks; each block pair meets in one cogroup task."""
    q_per_chunk = max(1, broadcast_bytes // (max(dim, 1) * 8))
    n_qchunks = max(1, math.ceil(n_queries / q_per_chunk))
    n_cands = cands.count()
    n_cblocks = max(1, math.ceil(n_cands / block_rows))
    left = cands.withColumn("_qc", F.explode(F.sequence(F.lit(0), F.lit(n_qchunks - 1)))).withColumn(
        "_cb", F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_cblocks)).cast("int")
    )
    # Rows only meet if their keys have the same type, as its hash deals them to the tasks.
    right = q.withColumn("_qc", F.pmod(F.xxhash64("query_id"), F.lit(n_qchunks)).cast("int")).withColumn(
        "_cb", F.explode(F.sequence(F.lit(0), F.lit(n_cblocks - 1)))
    )

    def run(ctable: pa.Table, qtable: pa.Table) -> pa.Table:
        qb = query_block_from_arrow(qtable, dim, metric, k, filtered)
        out = list(
            topk_stream(
                iter(ctable.to_batches()), qb, vec_col=vec_col, id_col=id_col, dim=dim, metric=metric,
                include_invalid=include_invalid, exclude_self=exclude_self, filtered=filtered, searcher=searcher,
            )
        )
        if not out:
            return pa.Table.from_batches([], schema=_partial_arrow_schema())
        return pa.Table.from_batches(out)

    return left.groupBy("_qc", "_cb").cogroup(right.groupBy("_qc", "_cb")).applyInArrow(run, PARTIAL_SCHEMA)


def probe_rows(
    queries: DataFrame, probes: Callable[[QueryBlock], dict], *, dim: int, metric: str, k: int | None,
    filtered: bool, group_col: str,
) -> DataFrame:
    """(query_id, group) for every group each query probes, computed in tasks over the queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            qb = query_block_from_arrow(pa.Table.from_batches([b]), dim, metric, k, filtered)
            if not qb.size:
                continue
            members = probes(qb)
            rows, groups = [], []
            for g, r in members.items():
                rows.append(r)
                groups.append(np.full(len(r), g, dtype=np.int64))
            if rows:
                r = np.concatenate(rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(qb.qid[r]), pa.array(np.concatenate(groups))], names=["query_id", group_col]
                )

    return queries.mapInArrow(run, f"query_id long, {group_col} long")


def grouped_knn_search(
    candidates: DataFrame,
    queries: DataFrame,
    keys: list[str],
    *,
    vec_col: str,
    dim: int,
    metric: str,
    k: int | None = None,
    id_col: str = "id",
    filtered: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    merge: bool = True,
    exclude_self: bool = False,
) -> DataFrame:
    """Exact top-k per query among the candidates sharing one of its group keys.

    ``candidates`` carries ``keys`` (e.g. an inverted list, a tree leaf or a
    cell) besides ``id_col`` and ``vec_col``; ``queries`` carries ``keys`` plus
    ``query_id`` and ``vector`` (and ``k`` when ``k`` is None).  A query may
    appear under several keys; its answer merges all of them, and a candidate
    found under two keys counts once.  Usable candidates only.

    Each (key, sub-block) group meets in one cogroup task.  Groups larger than
    ``block_rows`` are split by a hash of the id into sub-blocks, the queries of
    the group being repeated to each, so a hot key never lands in one task.
    """
    ship_package(candidates.sparkSession)
    largest = candidates.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    n_sub = max(1, math.ceil(largest / block_rows))
    ccols = [*keys, F.col(id_col).cast("long").alias(id_col), vec_col] + (["category", "price"] if filtered else [])
    cands = candidates.select(*ccols).withColumn("_sb", F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_sub)))
    qcols = [*keys, "query_id", F.col("vector").cast("array<double>").alias("vector")]
    if k is None:
        qcols.append(F.col("k").cast("int").alias("k"))
    if filtered:
        qcols += ["category", F.col("min_price").cast("double"), F.col("max_price").cast("double")]
    q = queries.select(*qcols)
    if n_sub > 1:
        q = q.withColumn("_sb", F.explode(F.sequence(F.lit(0), F.lit(n_sub - 1))))
    else:
        q = q.withColumn("_sb", F.lit(0).cast("long"))
    cands = cands.withColumn("_sb", F.col("_sb").cast("long"))
    q = q.withColumn("_sb", F.col("_sb").cast("long"))

    def run(ctable: pa.Table, qtable: pa.Table) -> pa.Table:
        if ctable.num_rows == 0 or qtable.num_rows == 0:
            return pa.Table.from_batches([], schema=_partial_arrow_schema())
        qb = query_block_from_arrow(qtable, dim, metric, k, filtered)
        out = list(
            topk_stream(
                iter(ctable.to_batches()), qb, vec_col=vec_col, id_col=id_col, dim=dim, metric=metric,
                include_invalid=False, exclude_self=exclude_self, filtered=filtered,
            )
        )
        if not out:
            return pa.Table.from_batches([], schema=_partial_arrow_schema())
        return pa.Table.from_batches(out)

    gkeys = [*keys, "_sb"]
    partial = cands.groupBy(*gkeys).cogroup(q.groupBy(*gkeys)).applyInArrow(run, PARTIAL_SCHEMA)
    # The same candidate reached through two keys has the same exact distance.
    return merge_topk(partial, may_repeat=True) if merge else partial


def _partial_arrow_schema() -> pa.Schema:
    return pa.schema(
        [("query_id", pa.int64()), ("id", pa.int64()), ("distance", pa.float64()), ("k", pa.int32())]
    )


def self_queries(df: DataFrame, *, id_col: str, vec_col: str) -> DataFrame:
    """Use each row of a table as a query against the same table."""
    return df.select(F.col(id_col).cast("long").alias("query_id"), F.col(vec_col).alias("vector"))

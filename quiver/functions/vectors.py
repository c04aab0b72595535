"""Vector math as Spark column expressions.

Every function here builds a JVM-side expression, so it runs inside whole-stage
codegen with no Python in the hot path.  For the small fixed dimensions a
collection declares, the sums are unrolled into plain arithmetic over
``v[0] .. v[dim-1]``; larger dimensions fall back to Spark's array lambdas.

All arithmetic is in double and in one fixed order (left to right over the
positions), the same order the NumPy block search in
``quiver.operators.blocks`` uses, so a distance computed on either path is
bit-identical and ties break the same way everywhere.

Validity rules shared by all distance functions:

* a vector is usable when it is not null, has exactly ``dim`` elements and all
  of them are finite;
* for cosine it must also have a non-zero norm;
* an unusable vector gets a null distance (never NaN, never an error).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Above this dimension the unrolled expressions get too large for codegen.
UNROLL_MAX_DIM = 128

INF = float("inf")

VectorLike = Column | Sequence[float]


def _col(v: Column | str) -> Column:
    return F.col(v) if isinstance(v, str) else v


def _elem(v: VectorLike, i: int) -> Column:
    if isinstance(v, Column):
        return v.getItem(i).cast("double")
    return F.lit(float(v[i]))


def _fold(terms: list[Column]) -> Column:
    acc = terms[0]
    for t in terms[1:]:
        acc = acc + t
    return acc


def _as_double_array(v: VectorLike) -> Column:
    if isinstance(v, Column):
        return v.cast("array<double>")
    return F.array(*[F.lit(float(x)) for x in v])


def dot(a: Column, b: VectorLike, dim: int) -> Column:
    """Sum of a[i] * b[i] over the first ``dim`` positions (no length check)."""
    if dim <= UNROLL_MAX_DIM:
        return _fold([_elem(a, i) * _elem(b, i) for i in range(dim)])
    return F.aggregate(
        F.zip_with(_as_double_array(a), _as_double_array(b), lambda x, y: x * y),
        F.lit(0.0),
        lambda s, x: s + x,
    )


def sq_norm(a: Column, dim: int) -> Column:
    """Sum of squared elements, left to right.

    One array lambda reads each element once; an unrolled form would read
    every element twice and is slower.  ``dim`` is kept for symmetry: the
    callers check the length.
    """
    return F.aggregate(a, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))


def sq_l2(a: Column, b: VectorLike, dim: int) -> Column:
    """Sum of squared differences over the first ``dim`` positions, left to right."""
    if dim <= 8:
        terms = []
        for i in range(dim):
            d = _elem(a, i) - _elem(b, i)
            terms.append(d * d)
        return _fold(terms)
    return F.aggregate(
        F.zip_with(_as_double_array(a), _as_double_array(b), lambda x, y: (x - y) * (x - y)),
        F.lit(0.0),
        lambda s, x: s + x,
    )


def is_finite(x: Column) -> Column:
    """True for a finite double; NaN sorts above infinity in Spark, so one bound suffices."""
    return x.isNotNull() & (x > F.lit(-INF)) & (x < F.lit(INF))


def finite_or_null(x: Column) -> Column:
    """``x`` when finite, else null (never NaN)."""
    return F.when(is_finite(x), x)


def vector_ok(v: Column | str, dim: int, *, nonzero: bool = False) -> Column:
    """True when ``v`` has exactly ``dim`` finite elements (and, if asked, a non-zero norm).

    Finiteness is read off the squared norm: any NaN or infinite element makes it
    non-finite.  Never null: an unusable vector gives false.
    """
    v = _col(v)
    s = F.when(v.isNotNull() & (F.size(v) == dim), sq_norm(v, dim))
    ok = (s < F.lit(INF)) & ((s > 0) if nonzero else (s >= 0))
    return F.coalesce(ok, F.lit(False))


def with_vector_ok(df: DataFrame, v: str, dim: int, name: str, *, nonzero: bool = False) -> DataFrame:
    """Add a boolean column ``name`` = :func:`vector_ok`, computing the norm only once."""
    tmp = f"_{name}_sq"
    staged = df.withColumn(tmp, F.when(F.col(v).isNotNull() & (F.size(v) == dim), sq_norm(F.col(v), dim)))
    s = F.col(tmp)
    ok = (s < F.lit(INF)) & ((s > 0) if nonzero else (s >= 0))
    return staged.withColumn(name, F.coalesce(ok, F.lit(False))).drop(tmp)


def python_vector_ok(q: Sequence[float] | None, dim: int, *, nonzero: bool = False) -> bool:
    """The same rule as :func:`vector_ok` for a query vector held on the driver."""
    if q is None or len(q) != dim:
        return False
    s = 0.0
    for x in q:
        if x is None:
            return False
        s = s + float(x) * float(x)
    if not (s == s) or s in (INF, -INF):
        return False
    return s > 0 if nonzero else True


def norm(v: Column | str, dim: int) -> Column:
    return F.sqrt(sq_norm(_col(v), dim))


def python_norm(q: Sequence[float]) -> float:
    s = 0.0
    for x in q:
        s = s + float(x) * float(x)
    return math.sqrt(s)


def raw_cosine_distance(v: Column | str, q: Sequence[float], dim: int) -> Column:
    """Unchecked ``1 - dot(v, q) / (|v| |q|)``: NaN or null for unusable vectors.

    Use :func:`with_distance_column`, which turns those into null, rather than
    testing this expression several times (it is large).
    """
    v = _col(v)
    if not python_vector_ok(q, dim, nonzero=True):
        raise ValueError(f"query vector must have {dim} finite elements and a non-zero norm")
    qn = F.lit(python_norm(q))
    return F.when(
        v.isNotNull() & (F.size(v) == dim),
        F.lit(1.0) - F.try_divide(dot(v, q, dim), F.sqrt(sq_norm(v, dim)) * qn),
    )


def raw_euclidean_distance(v: Column | str, q: Sequence[float], dim: int, *, squared: bool = False) -> Column:
    """Unchecked L2 distance (or its square): NaN or null for unusable vectors."""
    v = _col(v)
    if not python_vector_ok(q, dim):
        raise ValueError(f"query vector must have {dim} finite elements")
    s = sq_l2(v, q, dim)
    return F.when(v.isNotNull() & (F.size(v) == dim), s if squared else F.sqrt(s))


def clamp_cosine(d: Column) -> Column:
    """Cosine distance lies in [0, 2]; rounding can step just outside."""
    return F.least(F.greatest(d, F.lit(0.0)), F.lit(2.0))


def with_distance_column(
    df: DataFrame, v: str, q: Sequence[float], dim: int, metric: str, name: str = "distance", *, squared: bool = False
) -> DataFrame:
    """Add the distance of ``v`` to ``q`` under ``metric``; null for unusable vectors.

    The large arithmetic expression is computed once in one projection and only
    tested in the next, which keeps the generated code small.
    """
    tmp = f"_{name}_raw"
    if metric == "cosine":
        staged = df.withColumn(tmp, raw_cosine_distance(v, q, dim))
        out = F.when(is_finite(F.col(tmp)), clamp_cosine(F.col(tmp)))
    elif metric == "euclidean":
        staged = df.withColumn(tmp, raw_euclidean_distance(v, q, dim, squared=squared))
        out = finite_or_null(F.col(tmp))
    else:
        raise ValueError(f"unknown metric {metric!r}; expected 'cosine' or 'euclidean'")
    return staged.withColumn(name, out).drop(tmp)


def normalized(v: Column | str) -> tuple[Column, Column]:
    """(norm, unit vector) for a vector of any length, as double.

    The norm is null for a null vector.  The unit vector is null when the norm is
    null, zero or not finite.  The per-row norm is passed into ``zip_with`` as a
    repeated array rather than referenced inside the lambda, so the optimizer
    does not recompute it for every element.
    """
    v = _col(v).cast("array<double>")
    n = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    unit = F.when(
        is_finite(n) & (n > 0),
        F.zip_with(v, F.array_repeat(n, F.size(v)), lambda x, d: x / d),
    )
    return n, unit


def length_message(expected: Column | int, actual: Column) -> Column:
    """The length-check error text: ``Expected vector of length {n}, got {m}``."""
    exp = F.lit(expected) if isinstance(expected, int) else expected
    return F.format_string("Expected vector of length %d, got %d", exp, actual)


def allclose(a: Column, b: Column, *, rtol: float = 1e-5, atol: float = 1e-8) -> Column:
    """Tolerant vector equality: both null, or equal length with |a - b| <= atol + rtol * |b|.

    ``b`` is the reference side (the tolerance is asymmetric).  An infinity is
    close to itself only, NaN to nothing.  Never null.
    """
    ad = a.cast("array<double>")
    bd = b.cast("array<double>")
    close = F.forall(
        F.zip_with(
            ad,
            bd,
            lambda x, y: ~F.isnan(x) & ~F.isnan(y)
            & ((x == y) | (is_finite(y) & (F.abs(x - y) <= F.lit(atol) + F.lit(rtol) * F.abs(y)))),
        ),
        lambda c: F.coalesce(c, F.lit(False)),
    )
    both_present = a.isNotNull() & b.isNotNull()
    return F.when(a.isNull() & b.isNull(), F.lit(True)).when(
        both_present & (F.size(a) == F.size(b)), F.coalesce(close, F.lit(False))
    ).otherwise(F.lit(False))


def scalar_equal(a: Column, b: Column, *, floating: bool = False) -> Column:
    """Record-equality for scalars: null equals null, NaN equals nothing.

    Spark itself treats NaN as equal to NaN, so floating columns (``floating=True``)
    exclude it explicitly.
    """
    eq = a == b
    if floating:
        eq = eq & ~F.isnan(a) & ~F.isnan(b)
    return F.when(a.isNull() & b.isNull(), F.lit(True)).when(
        a.isNull() | b.isNull(), F.lit(False)
    ).otherwise(F.coalesce(eq, F.lit(False)))

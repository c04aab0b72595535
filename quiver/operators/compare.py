"""Tolerant record equality between rows and between versions of a collection.

Two records are equal when every scalar field is equal (null equals null, NaN
equals nothing) and each vector is null on both sides, or has the same length
on both sides with every element pair close: ``|a - b| <= 1e-8 + 1e-5 * |b|``
where ``b`` is the reference side.  The id is not compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quiver.functions import vectors as V

FLOATING = (T.DoubleType, T.FloatType)


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING)


def records_equal(a: str, b: str, scalars: dict[str, T.DataType], vectors: list[str]) -> Column:
    """Column: the record under alias ``a`` equals the one under alias ``b`` (b is the reference)."""
    parts = [
        V.scalar_equal(F.col(f"{a}.{c}"), F.col(f"{b}.{c}"), floating=_is_floating(t)) for c, t in scalars.items()
    ]
    parts += [V.allclose(F.col(f"{a}.{v}"), F.col(f"{b}.{v}")) for v in vectors]
    return reduce(lambda x, y: x & y, parts) if parts else F.lit(True)


def compare_versions(left: DataFrame, right: DataFrame, vectors: list[str], *, id_col: str = "id") -> DataFrame:
    """(id, status) for every id on either side: equal, different, only_left or only_right."""
    scalars = {f.name: f.dataType for f in left.schema.fields if f.name != id_col and f.name not in vectors}
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{id_col}") == F.col(f"r.{id_col}"), "full_outer")
    eq = records_equal("l", "r", scalars, vectors)
    status = (
        F.when(F.col(f"r.{id_col}").isNull(), F.lit("only_left"))
        .when(F.col(f"l.{id_col}").isNull(), F.lit("only_right"))
        .when(eq, F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    return joined.select(F.coalesce(F.col(f"l.{id_col}"), F.col(f"r.{id_col}")).alias(id_col), status.alias("status"))


RTOL = 1e-5
ATOL = 1e-8
TASK_ROWS = 1000  # rows of a group that are compared with as many others in one place


def _first_element_buckets(df: DataFrame, vectors: list[str]) -> tuple[DataFrame, list[str], list[str]]:
    """Add, per vector field, a kind (null / empty / values) and a bucket of its first element.

    Buckets are ``floor(x0 / width)`` with ``width = 2 * (atol + rtol * M)`` and
    M the largest finite |x0| in the table, so two elements within tolerance of
    each other are in the same or adjacent buckets.  Each infinity has a kind of
    its own.  Rows whose first element is NaN or null can equal nothing and are
    dropped.
    """
    firsts = {v: F.col(v).getItem(0).cast("double") for v in vectors}
    stats = df.select(
        *[F.max(F.when(V.is_finite(F.when(F.size(v) > 0, firsts[v])), F.abs(firsts[v]))).alias(v) for v in vectors]
    ).first()
    keyed, kinds, buckets = df, [], []
    for v in vectors:
        m = stats[v] if stats[v] is not None else 0.0
        width = 2.0 * (ATOL + RTOL * m)
        x0 = F.when(F.size(v) > 0, firsts[v])
        kind = F.when(F.col(v).isNull(), 0).when(F.size(v) == 0, 1).when(x0 == float("inf"), 3).when(x0 == float("-inf"), 4).otherwise(2)
        keyed = keyed.where(F.col(v).isNull() | (F.size(v) == 0) | (x0.isNotNull() & ~F.isnan(x0)))
        keyed = keyed.withColumn(f"_kind_{v}", kind).withColumn(
            f"_bucket_{v}", F.coalesce(F.floor(V.finite_or_null(x0) / F.lit(width)).cast("long"), F.lit(0).cast("long"))
        )
        kinds.append(f"_kind_{v}")
        buckets.append(f"_bucket_{v}")
    return keyed, kinds, buckets


def _sides(df: DataFrame, vectors: list[str], id_col: str, spread: bool = False) -> tuple[DataFrame, DataFrame, Column]:
    """Tables ``a`` and ``b`` and the condition under which row a is equal to row b and has the smaller id.

    Candidates meet on an exact equi-join: every scalar field (null-safe, so
    null matches null), each vector's length, and a tolerance-aware bucket of
    each vector's first element, with one side spread to the neighbouring
    buckets so no close pair is missed.  A row holding a NaN scalar can equal
    nothing and takes no part, nor does one that shares its scalars with no other.  The tolerant check of whole vectors then runs on
    these candidates only, so rows that merely share their scalars do not pair up.

    With ``spread`` a group of very many candidates is cut into blocks of about
    TASK_ROWS rows, and each pair of blocks meets under a key of its own.
    """
    scalars = {f.name: f.dataType for f in df.schema.fields if f.name != id_col and f.name not in vectors}
    no_nan = F.lit(True)
    for c, t in scalars.items():
        if _is_floating(t):
            no_nan = no_nan & ~F.coalesce(F.isnan(F.col(c)), F.lit(False))
    keyed = df.where(no_nan)
    for v in vectors:
        keyed = keyed.withColumn(f"_len_{v}", F.coalesce(F.size(F.col(v)), F.lit(-1)))
    keyed, kinds, buckets = _first_element_buckets(keyed, vectors)
    exact = list(scalars) + [f"_len_{v}" for v in vectors] + kinds
    keys = exact + buckets
    keyed = _not_alone(keyed, F.xxhash64(*exact))
    if spread:
        keyed = _with_blocks(keyed, F.xxhash64(*exact), id_col)
    right = keyed
    for bcol in buckets:
        right = right.withColumn(bcol, F.explode(F.array(F.col(bcol) - 1, F.col(bcol), F.col(bcol) + 1)))
    if spread:
        others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
        keyed = keyed.withColumn("_other", others).withColumnsRenamed({"_block": "_block_a", "_other": "_block_b"})
        right = right.withColumn("_other", others).withColumnsRenamed({"_block": "_block_b", "_other": "_block_a"})
        keys += ["_block_a", "_block_b"]
    a, b = keyed.alias("a"), right.alias("b")
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    cond.append(F.col(f"a.{id_col}") < F.col(f"b.{id_col}"))
    cond += [V.allclose(F.col(f"a.{v}"), F.col(f"b.{v}")) for v in vectors]
    return a, b, reduce(lambda x, y: x & y, cond)


def _not_alone(df: DataFrame, group: Column) -> DataFrame:
    """The rows whose ``group`` holds another row too."""
    df = df.withColumn("_group", group)
    shared = df.groupBy("_group").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > 1)
    return df.join(shared, "_group", "left_semi").drop("_group")


def _with_blocks(df: DataFrame, group: Column, id_col: str) -> DataFrame:
    """Add ``_blocks``, the number of blocks of the row's ``group``, and ``_block``, the row's own."""
    df = df.withColumn("_group", group)
    sizes = df.groupBy("_group").agg(F.count(F.lit(1)).alias("_size"))
    large = sizes.where(F.col("_size") > TASK_ROWS)  # at most one in TASK_ROWS of the rows' number, so it can be broadcast
    blocks = F.ceil(F.coalesce("_size", F.lit(1)) / TASK_ROWS).cast("int")
    sized = df.join(F.broadcast(large), "_group", "left").withColumn("_blocks", blocks).drop("_group", "_size")
    return sized.withColumn("_block", F.pmod(F.xxhash64(id_col), F.col("_blocks")).cast("int"))


def equal_pairs(df: DataFrame, vectors: list[str], *, id_col: str = "id") -> DataFrame:
    """(id_a, id_b) for every pair of rows, id_a < id_b, that are equal in every field but the id.

    Each pair is listed once, however large its group; the work on a large group
    is spread over the tasks.
    """
    a, b, same = _sides(df, vectors, id_col, spread=True)
    return a.join(b, same).select(F.col(f"a.{id_col}").alias("id_a"), F.col(f"b.{id_col}").alias("id_b"))


def repeated_ids(df: DataFrame, vectors: list[str], *, id_col: str = "id") -> DataFrame:
    """Ids of the rows that repeat the values of a row with a smaller id; no pairs are listed."""
    a, b, same = _sides(df, vectors, id_col)
    return b.join(a, same, "left_semi").select(id_col).distinct()

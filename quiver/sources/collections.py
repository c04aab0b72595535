"""Collections as Parquet tables: schemas, vector-field declarations and storage places.

A collection is an ordinary table with an ``id`` column, scalar metadata
columns and zero or more vector columns.  Each vector column is declared with a
dimension and a metric (``cosine`` or ``euclidean``); the declaration lives in
a small catalog table and is also attached to the column as Spark field
metadata ``{"dim": n, "metric": m}``, which Parquet keeps across a write and a
read.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

METRICS = ("cosine", "euclidean")

# Scalar (non-vector) columns of the product collection, in table order.
PRODUCT_SCALARS = ("name", "brand", "category", "price", "stock", "rating", "created_at")
PAYLOAD_FIELDS = ("name", "brand", "category", "price", "stock", "rating")

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("stock", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text_vec", T.ArrayType(T.FloatType())),
        T.StructField("shape_vec", T.ArrayType(T.DoubleType())),
    ]
)
PRODUCT_COLUMNS = tuple(f.name for f in PRODUCT_SCHEMA.fields)


class CollectionNotRegistered(RuntimeError):
    pass


@dataclass(frozen=True)
class VectorField:
    """A declared vector column."""

    name: str
    dim: int
    metric: str

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"unknown metric {self.metric!r} for field {self.name}; expected one of {METRICS}")
        if self.dim < 1:
            raise ValueError(f"dimension of field {self.name} must be at least 1, got {self.dim}")

    @property
    def metadata(self) -> dict:
        return {"dim": self.dim, "metric": self.metric}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table stored as ``{base_dir}/{name}.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def declared_fields(catalog: DataFrame, collection: str) -> list[VectorField]:
    """Vector fields declared for ``collection`` in a catalog table.

    The catalog has columns (collection, field, dim, metric) and holds one row
    per declared field; it does not grow with the data, so it is read to the
    driver.  An unknown metric or a dimension below 1 raises.
    """
    rows = (
        catalog.where(F.col("collection") == collection)
        .select("field", "dim", "metric")
        .distinct()
        .orderBy("field")
        .collect()
    )
    fields = [VectorField(r["field"], int(r["dim"]), r["metric"]) for r in rows]
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        raise ValueError(f"conflicting declarations for a vector field of {collection}: {names}")
    return fields


def product_fields(spark: SparkSession, base_dir: str) -> dict[str, VectorField]:
    """The declared vector fields of the ``products`` collection, by name."""
    return {f.name: f for f in declared_fields(read_table(spark, base_dir, "vector_fields"), "products")}


def field_from_metadata(df: DataFrame, column: str) -> VectorField | None:
    """Read a column's declaration back from its Spark field metadata, if present."""
    md = df.schema[column].metadata or {}
    if "dim" in md and "metric" in md:
        return VectorField(column, int(md["dim"]), str(md["metric"]))
    return None


def with_vector_metadata(df: DataFrame, fields: dict[str, VectorField] | list[VectorField]) -> DataFrame:
    """Attach ``{dim, metric}`` metadata to each declared vector column of ``df``."""
    by_name = fields if isinstance(fields, dict) else {f.name: f for f in fields}
    cols: list[Column] = []
    for c in df.columns:
        if c in by_name:
            cols.append(F.col(c).alias(c, metadata=by_name[c].metadata))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for tables this library writes (indexes, new versions, logs).

    It is the cluster's checkpoint directory, read from the session.  When none
    is set and Spark runs in local mode, a fresh local folder is made and set as
    the checkpoint directory; on a cluster an unset directory is an error, as a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    d = tempfile.mkdtemp(prefix="quiver-")
    sc.setCheckpointDir(d)
    return (sc.getCheckpointDir() or d).rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under :func:`scratch_root` for one written table."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local or distributed)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def table_state(spark: SparkSession, path: str) -> tuple[int, int]:
    """Changes whenever the table's files do: their number, and a hash over their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(int(x or 0) for x in files.agg(F.count(F.lit(1)), F.sum(marks)).first())

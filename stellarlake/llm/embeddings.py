"""Near-duplicate vectors by an exact range join on angles.

A sample of the vectors serves as pivots, and every vector belongs to the cell of its nearest
pivot. If two vectors are at most an angle t apart, then by the triangle inequality the first one's
angle to the second one's pivot exceeds its angle to its own pivot by at most 2 t. So every vector
also visits the later cells that it is that close to, and each cell is joined on its own.

Large cells are cut into tiles. A task multiplies two blocks of vectors and returns, for each
vector with links, their number and one vector of its group; pairs are never listed. How many cells
a vector visits depends on the data: clustered vectors visit few, directions spread evenly over many
dimensions visit most, and then the join compares nearly all vectors, as any exact one has to.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellarlake.llm.graph import connected_components
from stellarlake.sources.tables import read_table

VECTORS_PER_PIVOT, MOST_PIVOTS, BLOCK = 4_000, 512, 4_096


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors from a column of float64 bytes."""
    x = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _bytes_of(width: int):
    """Turns arrays into bytes of ``width`` doubles, shorter ones padded with zeros."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            n = np.diff(vectors.offsets.to_numpy())
            padded = np.zeros((len(n), width))
            padded[np.arange(width) < n[:, None]] = vectors.flatten().to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("n"), pa.array([x.tobytes() for x in padded], pa.binary())],
                ["node", "n", "vector"])
    return pack


def _cells(pivots: np.ndarray, angle: float):
    """Adds a row for the cell of each vector, and one for each later cell that it visits."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                away = np.arccos(np.clip(_matrix(part.column("vector")) @ pivots.T, -1, 1))
                home = away.argmin(axis=1)
                near = away <= away.min(axis=1, keepdims=True) + 2 * angle + 1e-9
                near &= np.arange(len(pivots)) >= home[:, None]
                row, cell = np.nonzero(near)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(cell), pa.array(cell == home[row])],
                    ["node", "n", "vector", "cell", "home"])
    return assign


def _compare(cosine: float):
    """Links between the base vectors of a tile and its guests."""
    def compare(tile: pa.Table) -> pa.Table:
        base = tile["base"].to_numpy(zero_copy_only=False)
        x, nodes, n = _matrix(tile["vector"]), tile["node"].to_numpy(), tile["n"].to_numpy()
        bases, guests = np.flatnonzero(base), np.flatnonzero(~base)
        visiting = ~tile["home"].to_numpy(zero_copy_only=False)[guests]
        links, group = np.zeros(len(x), np.int64), np.arange(len(x))
        for a in range(0, len(bases), 256):
            rows = bases[a:a + 256]
            near = (x[rows] @ x[guests].T >= cosine) & (nodes[rows][:, None] != nodes[guests])
            links[rows] += near @ n[guests]
            links[guests] += (n[rows] @ near) * visiting  # home vectors are counted as bases
            for i in np.flatnonzero(near.any(axis=1)):
                joined = np.unique(np.append(group[guests[near[i]]], group[rows[i]]))
                if len(joined) > 1:
                    group[np.isin(group, joined)] = joined[0]
        found = np.flatnonzero((links > 0) | (group != np.arange(len(x))))
        return pa.table({"node": nodes[found], "links": links[found], "other": nodes[group[found]]})
    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``) with its links.

    Two vectors are linked if their cosine, in double precision, is at least ``cosine``. Returns
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id reachable
    by links) and ``kept`` (whether that is the row's own). Vectors that are NULL, empty, zero or
    hold a NULL or non-finite component have no links. Shorter vectors count as padded with zeros.
    Rows with equal vectors are compared once and linked with each other.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, vector).alias("vector"))
    distinct = rows.where("vector IS NOT NULL").groupBy("vector").agg(
        F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("n")) \
        .withColumn("node", F.monotonically_increasing_id()).checkpoint()
    total, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    alone = rows.where("vector IS NULL").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not total:
        return alone.withColumn("kept", F.lit(True))

    packed = distinct.select("node", "n", "vector").mapInArrow(_bytes_of(width), "node long, n long, vector binary")
    wanted = min(MOST_PIVOTS, 1 + total // VECTORS_PER_PIVOT)
    pivots = _matrix(packed.orderBy(F.xxhash64("vector")).limit(wanted).toArrow()["vector"])
    member = packed.mapInArrow(_cells(pivots, float(np.arccos(cosine))),
                               "node long, n long, vector binary, cell long, home boolean")
    sizes = member.groupBy("cell").agg((1 + F.floor(F.count_if("home") / BLOCK)).alias("bases"),
                             (1 + F.floor(F.count(F.lit(1)) / BLOCK)).alias("guests")).checkpoint()
    # Every vector is a guest in its cells, and at home a base, too.
    role = F.explode(F.when(F.col("home"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False))))
    own, others = (F.when(F.col("base"), F.col(x)).otherwise(F.col(y))
                   for x, y in (("bases", "guests"), ("guests", "bases")))
    tiles = (member.join(F.broadcast(sizes), "cell").withColumn("base", role)  # a row for each pivot
             .withColumn("own", F.pmod(F.xxhash64("node"), own))
             .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
             .select("cell", "node", "n", "vector", "home", "base",
                     F.when(F.col("base"), F.col("own")).otherwise(F.col("other")).alias("row"),
                     F.when(F.col("base"), F.col("other")).otherwise(F.col("own")).alias("column")))
    links = tiles.groupBy("cell", "row", "column").applyInArrow(
        _compare(cosine), "node long, links long, other long").checkpoint()
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = (distinct.drop("vector").join(groups, "node", "left").join(counted, "node", "left")
             .withColumn("component", F.coalesce("component", "node")).checkpoint())
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(least, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"))
    linked = rows.join(distinct.select("vector", "node"), "vector").join(found, "node") \
        .select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and verdict for every embedding at a cosine of 0.95."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))

"""Near-duplicate embeddings by tiled cosine comparison with early stopping.

Vectors of one label are dealt into tiles, and every pair of tiles is compared
in one task.  The task turns both tiles to their principal axes, so the
leading dimensions carry most of each product.  It sums those first; what the
remaining dimensions can add is at most the product of the two remaining
norms, and pairs that cannot reach the threshold any more are dropped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaline.llm.batches import quoted, saved
from quotaline.llm.components import connected_components, local_roots

# Distinct vectors in a tile; a task holds two tiles.
TILE = 2048
# Dimensions summed between two checks of the bound, and rows of a tile taken at a time.
STEP, ROWS = 16, 512
# Keeps rounding errors of the rotated products from dropping a pair at the threshold.
SLACK = 1e-9


def unit_rows(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = flat.reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float):
    """Blocks of index pairs ``(i, j)`` of unit rows with ``x[i] . y[j] >= threshold``."""
    both = np.concatenate((x, y))
    axes = np.linalg.eigh(both.T @ both)[1][:, ::-1]
    rx, ry = x @ axes, y @ axes
    rest_x, rest_y = (np.sqrt(np.cumsum((r * r)[:, ::-1], axis=1)[:, ::-1]) for r in (rx, ry))
    dims = x.shape[1]
    for at in range(0, len(x), ROWS):
        end, to = min(STEP, dims), min(at + ROWS, len(x))
        partial = rx[at:to, :end] @ ry[:, :end].T
        if end < dims:
            can = partial + rest_x[at:to, end, None] * rest_y[None, :, end] >= threshold - SLACK
        else:
            can = partial >= threshold - SLACK
        i, j = np.nonzero(can)
        if len(i) * 8 > can.size:  # many candidates: one dense product is cheaper than pair by pair
            i, j = np.nonzero(x[at:to] @ y.T >= threshold)
            yield i + at, j
            continue
        product = partial[i, j]
        i = i + at
        while end < dims and len(i):
            start, end = end, min(end + STEP, dims)
            product = product + np.einsum("ij,ij->i", rx[i, start:end], ry[j, start:end])
            bound = product + rest_x[i, end] * rest_y[j, end] if end < dims else product
            can = bound >= threshold - SLACK
            i, j, product = i[can], j[can], product[can]
        exact = np.einsum("ij,ij->i", x[i], y[j]) >= threshold
        yield i[exact], j[exact]


def _compare_tiles(table: pa.Table, threshold: float) -> pa.Table:
    """``(node, links, root)`` of one pair of tiles: copies linked to each vector, and the first vector it reaches."""
    table = table.combine_chunks()
    node, copies, tile = (table.column(c).to_numpy() for c in ("node", "copies", "tile"))
    x = unit_rows(table.column("vector").combine_chunks() if table.num_rows else pa.array([]))
    low, high = (np.flatnonzero(tile == t) for t in (tile.min(), tile.max()))
    one_tile = tile.min() == tile.max()
    links, ends = np.zeros(len(node), np.int64), [(np.zeros(0, np.int64),) * 2]
    if not one_tile or table.column("alone")[0].as_py():
        for i, j in linked_pairs(x[low], x[high], threshold):
            i, j = low[i], high[j]
            if one_tile:
                i, j = i[i < j], j[i < j]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            root = local_roots(i, j, len(node))
            moved = np.flatnonzero(root != np.arange(len(node)))
            ends.append((moved, root[moved]))
    i, j = (np.concatenate(x) for x in zip(*ends))
    out = pa.table({"node": node, "links": links, "root": node[local_roots(i, j, len(node))]})
    return out.filter(pa.array(links > 0))


def linked_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(id, n_links, component_id)`` per row of ``vectors``, linking rows of one label by cosine.

    Two vectors link when their labels are equal and not NULL, they have the
    same length and their cosine, in double precision, is at least
    ``threshold`` (above 0).  ``n_links`` counts the other rows linked
    directly, ``component_id`` is the smallest id reachable.  A vector that is
    NULL, empty, all zero or holds a NULL or non-finite component links with
    nothing and is its own component.  Equal vectors are compared once for all
    of their copies; copies, repeated rows included, link with each other.
    Ids must be whole numbers.  Other columns are ignored; an empty table
    gives an empty one.
    """
    rows = vectors.select(
        F.col(quoted(id_col)).alias("id"),
        F.col(quoted(label_col)).alias("label"),
        F.col(quoted(vector_col)).cast("array<double>").alias("vector"),
    )
    good = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & good & F.exists("vector", lambda v: v != 0), F.lit(False))
    classes = saved(
        rows.where(usable & F.col("id").isNotNull())
        .groupBy("label", "vector")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
        .withColumn("size", F.size("vector"))
    )
    tiles = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    # A row of tile t goes to the task of every tile pair that t is part of.
    placed = (
        classes.join(tiles, ["label", "size"])
        .withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select(
            "label", "size", "node", "copies", "vector", "tile",
            F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b"),
            (F.col("tile") == F.col("other")).alias("alone"),
        )
    )
    compared = saved(
        placed.groupBy("label", "size", "a", "b").applyInArrow(
            lambda table: _compare_tiles(table, threshold), "node long, links long, root long"
        )
    )
    links = compared.groupBy(F.col("node").alias("class")).agg(F.sum("links").alias("links"))
    roots = connected_components(compared.select("node", "root"))
    found = (
        classes.join(links, F.col("node") == F.col("class"), "left")
        .join(roots.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
        .select(
            F.col("label").alias("l"),
            F.col("vector").alias("v"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    return rows.join(found, (F.col("label") == F.col("l")) & (F.col("vector") == F.col("v")), "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )

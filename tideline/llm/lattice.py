"""Near-duplicate embeddings by lattice hashing.

Each of several tables projects the unit vectors at random to eight dimensions
per code and decodes every eight to the nearest point of the E8 lattice, the
densest packing there. The lattice points name the vector's cell. A vector is
also put into the neighbouring cells it is closest to, so near vectors on both
sides of a border meet. Whatever meets is compared by cosine in double
precision. Crowded cells are compared in parts, and a cell returns counts and
a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import read_table
from tideline.llm.cells import deal_cells
from tideline.llm.components import connected_components
from tideline.session import materialize

COSINE = 0.9
TABLES = 8
CODES = 2
#: Lattice spacing; larger cells find more and compare more.
WIDTH = 2.2
#: Cells of a table that a vector is put into: its own and its nearest neighbours.
CELLS = 3
CELL_PART = 1024


def _even(x: np.ndarray, flips: int) -> tuple[np.ndarray, np.ndarray]:
    """Nearest integer points with an even sum, or those after moving the next coordinates, and distances."""
    near = np.rint(x)
    off = x - near
    order = np.argsort(-np.abs(off), axis=1)
    odd = near.sum(1).astype(np.int64) & 1
    step = np.where(off >= 0, 1.0, -1.0)
    rows = np.arange(len(x))
    # An odd sum needs one move, an even one none; the neighbour takes the next one or two moves.
    for rank in range(flips * 2 + 1):
        move = (rank < flips * 2) if rank > 0 or flips else False
        chosen = order[:, rank]
        use = np.where(odd == 1, (rank == flips), move)
        near[rows, chosen] += np.where(use, step[rows, chosen], 0)
    return near, ((x - near) ** 2).sum(1)


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 points to each row of eight numbers, doubled to be whole, nearest first, and distances."""
    found, distances = [], []
    for shift in (0.0, 0.5):
        for flips in (0, 1):
            near, distance = _even(x - shift, flips)
            found.append((2 * (near + shift)).astype(np.int64))
            distances.append(distance)
    found, distances = np.stack(found, 1), np.stack(distances, 1)
    order = np.argsort(distances, axis=1, kind="stable")
    return np.take_along_axis(found, order[:, :, None], 1), np.take_along_axis(distances, order, 1)


def cells(unit: np.ndarray, tables: int = TABLES, codes: int = CODES, width: float = WIDTH, count: int = CELLS, seed: int = 0) -> np.ndarray:
    """Keys of the ``count`` nearest cells of each vector in each table: rows x tables x count, nearest first."""
    rng = np.random.default_rng(seed)
    out = np.empty((len(unit), tables, count), np.int64)
    mix = rng.integers(1, 2**62, (codes, 8)) * 2 + 1
    for table in range(tables):
        near, far, gaps = [], [], []
        for code in range(codes):
            found, distance = lattice_points(unit @ rng.normal(size=(unit.shape[1], 8)) / width)
            keys = (found * mix[code]).sum(2)
            near.append(keys[:, 0])
            far.append(keys[:, 1:])
            gaps.append(distance[:, 1:] - distance[:, :1])
        home = np.sum(near, axis=0) + table
        # A neighbouring cell changes one code; take those that are least farther away.
        changed = np.concatenate([home[:, None] - n[:, None] + f for n, f in zip(near, far)], axis=1)
        order = np.argsort(np.concatenate(gaps, axis=1), axis=1, kind="stable")[:, : count - 1]
        out[:, table, 0] = home
        out[:, table, 1:] = np.take_along_axis(changed, order, 1)
    return out


def _linked(group: pa.StructArray, i: int, j: int, cell: int, cosine: float):
    """Counts of links first met in this cell, and links that connect its groups."""
    unit, codes = (np.stack(group.field(k).to_numpy(zero_copy_only=False)) for k in ("unit", "codes"))
    ids, copies, own = (group.field(k).to_numpy() for k in ("id", "copies", "own"))
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    a, b = np.nonzero(np.triu(near))
    if i != j:  # pairs within one part are counted where it meets itself
        a, b = a[own[a] != own[b]], b[own[a] != own[b]]
    counts = np.zeros(len(ids), np.int64)
    for k in range(0, len(a), 20000):
        x, y = a[k : k + 20000], b[k : k + 20000]
        shared = np.where(codes[x][:, :, None] == codes[y][:, None, :], codes[x][:, :, None], np.iinfo(np.int64).max)
        here = shared.min((1, 2)) == cell
        np.add.at(counts, x[here], copies[y[here]])
        np.add.at(counts, y[here], copies[x[here]])
    left, stack, edges = np.flatnonzero(near.any(1)), [], []
    while len(left) or stack:
        if not stack:
            stack, left = [left[0]], left[1:]
        at = stack.pop()
        met = near[at, left]
        edges += [(ids[at], other) for other in ids[left[met]]]
        stack.extend(left[met].tolist())
        left = left[~met]
    some = np.flatnonzero(counts)
    return ids[some], counts[some], np.array(edges, np.int64).reshape(-1, 2)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``cosine``.

    ``vectors`` has an integer vec_id and embedding (an array of numbers); other columns are
    ignored. Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable) and kept (whether it is that one). A vector that is
    null, zero, or has a null or non-finite component links with nothing; neither do vectors of
    different lengths. Equal vectors are compared once. Recall depends on the lattice settings:
    above 0.95 for a cosine of just 0.9, and higher for nearer vectors.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = materialize(rows.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))

    def place(batches):
        for batch in batches:
            data = batch["embedding"].to_numpy(zero_copy_only=False)
            sizes = np.array([len(x) for x in data])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                unit = np.stack(data[at])
                unit = unit / np.abs(unit).max(1, keepdims=True)  # so that squares neither overflow nor vanish
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                codes = cells(unit).reshape(len(at), -1)
                part = batch.take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["copies"], pa.array(list(unit), pa.list_(pa.float64())), pa.array(list(codes), pa.list_(pa.int64()))], ["id", "copies", "unit", "codes"]
                )

    placed = distinct.mapInArrow(place, "id long, copies long, unit array<double>, codes array<long>")
    placed = placed.withColumn("size", F.size("unit")).withColumn("cell", F.explode(F.array_distinct("codes")))
    together = (
        deal_cells(placed, ["size", "cell"], "id", CELL_PART)
        .groupBy("size", "cell", "i", "j")
        .agg(F.collect_list(F.struct("id", "copies", "own", "unit", "codes")).alias("members"))
        .where(F.size("members") > 1)
        .select("cell", "i", "j", "members")
    )

    def compare(batches):
        for batch in batches:
            for cell, i, j, members in zip(*(batch[c] for c in ("cell", "i", "j", "members"))):
                ids, counts, edges = _linked(members.values, i.as_py(), j.as_py(), cell.as_py(), cosine)
                if len(edges):
                    none = np.zeros(len(edges), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(ids, edges[:, 0])), pa.array(np.append(ids, edges[:, 1])), pa.array(np.append(counts, none))], ["a", "b", "n"])

    found = materialize(together.mapInArrow(compare, "a long, b long, n long"))
    groups = connected_components(found.where("a != b").select("a", "b"))
    counts = found.where("n > 0").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    known = distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")
    )
    linked = rows.where(usable).join(known, "embedding").select("vec_id", "n", "component")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n"), F.col("vec_id").alias("component"))
    return linked.union(alone).select("vec_id", F.col("n").alias("n_links"), F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))

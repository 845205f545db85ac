"""Near-duplicate embedding detection using an exact range join in a metric space.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance, the search radius. Each
vector is assigned to a home cell of its nearest pivot and probes the cells that the triangle inequality cannot
prune. Each cell's members are then joined with its probes independently (Das Sarma, He and Chaudhuri, 2014).

Each pivot has two cells. The core holds the vectors within half the radius, which are all linked to each other
and need no pairwise comparison, however many near-duplicates there are. The shell holds the rest.

The join is exact on any data, but its cost depends on how well the data clusters: vectors distributed uniformly
over many dimensions probe almost every shell.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    ceil,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from larder.llm.blocks import group_by_parent_index
from larder.llm.groups import with_component_min
from larder.operators.components import merge_stars
from larder.plans.scratch import materialize, materialize_with_metrics
from larder.plans.sizes import repartition_for_fan_out
from larder.plans.skew import skew_join

MIN_COSINE = 0.9
# There is one pivot per `CELL_ROWS` distinct vectors, up to `MAX_PIVOTS`. Larger cells are joined in tiles.
CELL_ROWS = 2_048
MAX_PIVOTS = 4_096

# Approximate maximum number of cell members (hosts) and probes (guests) per tile, as multiples of `cell_rows`.
_TILE_HOSTS, _TILE_GUESTS = 2, 8
_ROWS_AT_A_TIME = 512
# Bounds are relaxed by this margin, which far exceeds the rounding error of a cosine or a distance.
_TOLERANCE = 1e-6
_DIGEST_COLUMNS = ["digest_1", "digest_2"]


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    cell_rows: int = CELL_ROWS,
    max_pivots: int = MAX_PIVOTS,
) -> DataFrame:
    """Return (vec_id, n_links, component_id) for each row of `vectors` (vec_id, embedding); other columns are ignored.

    Two rows are linked if their cosine similarity, in double precision, is at least `min_cosine`. `n_links` counts
    the other rows linked directly, and `component_id` is the smallest id in the connected component. Vectors that
    are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different
    dimensions are never linked. Ids may be duplicated or null; a repeated row counts like any other duplicate.
    """
    is_valid = expr(
        "forall(embedding, x -> abs(double(x)) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    rows = vectors.select("vec_id", when(is_valid, col("embedding")).alias("embedding"))
    rows = rows.withColumns(
        {name: xxhash64(lit(name), "embedding") for name in _DIGEST_COLUMNS}
    )
    by_embedding = rows.filter("embedding IS NOT NULL").groupBy(
        *_DIGEST_COLUMNS, "embedding"
    )
    nodes = by_embedding.agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    nodes, metrics = materialize_with_metrics(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    pivot_index = _PivotIndex(
        _sample_vectors(
            nodes,
            metrics["rows"],
            min(max_pivots, math.ceil(metrics["rows"] / cell_rows)),
        ),
        min_cosine,
    )
    matches = materialize(
        _join_cells(_assign_cells(nodes, pivot_index), min_cosine, cell_rows)
    )
    groups = with_component_min(
        nodes,
        matches.filter("node != centre").selectExpr("node AS src", "centre AS dst"),
    )
    groups = groups.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    groups = groups.selectExpr(
        *_DIGEST_COLUMNS, "copies - 1 + coalesce(links, 0) AS n_links", "group_first"
    )
    return skew_join(
        rows.drop("embedding"), groups, _DIGEST_COLUMNS, "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(group_first, vec_id) AS component_id",
    )


class _PivotIndex:
    """Partitions the vectors of each dimension into cells around pivots that are more than the search radius apart.

    A cell id packs the vector dimension, the pivot id, and a low bit that is set for a shell.
    """

    def __init__(self, sample: Iterable[np.ndarray], min_cosine: float):
        self._reach = float(_cosine_to_euclidean(np.float64(min_cosine)))
        self._pivots: dict[int, np.ndarray] = {}
        vectors_by_dim: dict[int, list[np.ndarray]] = {}
        for vector in sample:
            vectors_by_dim.setdefault(len(vector), []).append(vector)
        for dim, vectors in vectors_by_dim.items():
            points = _l2_normalize(_rescale(np.stack(vectors)))
            is_pivot = np.ones(len(vectors), bool)
            for i, point in enumerate(points):
                is_pivot[i] = not (points[:i] @ point >= min_cosine)[is_pivot[:i]].any()
            self._pivots[dim] = points[is_pivot]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return each vector's home cell and the cells it probes. Any two cells are probed in one direction only."""
        dim = vectors.shape[1]
        pivots = self._pivots.get(dim, np.eye(1, dim))
        cosines = _l2_normalize(vectors) @ pivots.T
        home_pivot = cosines.argmax(axis=1)[:, None]
        pivot_ids = np.arange(len(pivots))
        distances = _cosine_to_euclidean(cosines)
        min_distance = distances.min(axis=1, keepdims=True)
        in_shell = min_distance > self._reach / 2 - _TOLERANCE
        radius = self._reach + _TOLERANCE

        near_core = distances - self._reach / 2 <= radius
        near_shell = distances - min_distance <= 2 * radius
        # In Euclidean space, the distance to the hyperplane bisecting the two pivots gives a tighter bound.
        near_shell &= cosines.max(
            axis=1, keepdims=True
        ) - cosines <= radius * _cosine_to_euclidean(
            pivots[home_pivot[:, 0]] @ pivots.T
        )
        is_probe_side = np.where(
            (home_pivot + pivot_ids) % 2, home_pivot < pivot_ids, home_pivot > pivot_ids
        )
        probes_core = near_core & (in_shell | is_probe_side)
        probes_shell = (
            near_shell & in_shell & (is_probe_side | (home_pivot == pivot_ids))
        )
        vector_idx, probed_cells = np.nonzero(
            np.stack([probes_core, probes_shell], axis=2).reshape(len(vectors), -1)
        )
        home_cells = (dim << 32) + (2 * home_pivot + in_shell).ravel()
        return home_cells, group_by_parent_index(
            vector_idx, pa.array((dim << 32) + probed_cells), len(vectors)
        )


def _sample_vectors(
    nodes: DataFrame, num_vectors: int, sample_size: int
) -> list[np.ndarray]:
    """Sample at most `sample_size` of the `num_vectors` vectors by hash."""
    candidates = nodes.filter(
        pmod(_DIGEST_COLUMNS[0], lit(max(num_vectors, 1))) < 4 * sample_size
    )
    sample = (
        candidates.orderBy(_DIGEST_COLUMNS[1])
        .limit(sample_size)
        .select("embedding")
        .toArrow()
    )
    return list(sample["embedding"].to_numpy())


def _assign_cells(nodes: DataFrame, pivot_index: _PivotIndex) -> DataFrame:
    """Assign each node its home cell and cells to probe, and materialize (node, copies, embedding, home, visits)."""

    def assign_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                same_dim_rows = batch.filter(dims == dim)
                for start in range(0, len(same_dim_rows), _ROWS_AT_A_TIME):
                    rows = same_dim_rows[start : start + _ROWS_AT_A_TIME]
                    home_cells, probed_cells = pivot_index.place(
                        _to_matrix(rows["embedding"])
                    )
                    yield rows.append_column(
                        "home", pa.array(home_cells)
                    ).append_column("visits", probed_cells)

    nodes = nodes.select("node", "copies", "embedding")
    return materialize(
        nodes.mapInArrow(
            assign_batches, f"{nodes.schema.toDDL()}, home bigint, visits array<bigint>"
        )
    )


def _join_cells(assignments: DataFrame, min_cosine: float, cell_rows: int) -> DataFrame:
    """Return (node, links, centre) for each tile or core in which a vector has links.

    `links` is the link count, and `centre` is a node in the same connected component.
    """
    exploded = assignments.select(
        "*", posexplode(array_prepend("visits", col("home"))).alias("place", "cell")
    )
    exploded = exploded.selectExpr(
        "cell",
        "place = 0 AS is_host",
        "cell = home AS at_home",
        "node",
        "copies",
        "embedding",
    )
    cell_stats = exploded.groupBy("cell").agg(
        ceil(count_if("is_host") / (_TILE_HOSTS * cell_rows)).alias("down"),
        ceil(count_if(~col("is_host")) / (_TILE_GUESTS * cell_rows)).alias("across"),
        expr("sum(copies) FILTER (WHERE is_host) AS residents"),
        expr("min(node) FILTER (WHERE is_host) AS centre"),
    )
    exploded = skew_join(exploded, materialize(cell_stats.filter("down > 0")), "cell")
    core_links = exploded.filter("is_host AND cell % 2 = 0").selectExpr(
        "node", "residents - copies AS links", "centre"
    )

    tile_row_expr = "transform(sequence(0, across - 1), i -> pmod(xxhash64(node), down) * across + i)"
    tile_column_expr = "transform(sequence(0, down - 1), i -> i * across + pmod(xxhash64(node), across))"
    tile_expr = f"explode(if(is_host, {tile_row_expr}, {tile_column_expr})) AS tile"
    tiles = exploded.filter("across > 0").selectExpr(
        "cell", tile_expr, "is_host", "at_home", "node", "copies", "embedding"
    )

    def join_tile(rows: pa.Table) -> pa.Table:
        return _join_tile(rows.sort_by([("is_host", "descending")]), min_cosine)

    grouped = repartition_for_fan_out(tiles, "cell", "tile").groupBy("cell", "tile")
    return grouped.applyInArrow(
        join_tile, "node bigint, links bigint, centre bigint"
    ).union(core_links)


def _join_tile(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Compare the cell members, which must come first in `rows`, with the probes. Emit link counts, not pairs."""
    nodes, duplicate_counts, in_home_cell = (
        rows[name].to_numpy() for name in ("node", "copies", "at_home")
    )
    vectors = _to_matrix(rows["embedding"].combine_chunks())
    members = slice(rows["is_host"].to_numpy().sum())
    points = _l2_normalize(vectors)
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start in range(members.stop, len(rows), _ROWS_AT_A_TIME):
        cosines = points[start : start + _ROWS_AT_A_TIME] @ points[members].T
        probe_idx, member_idx = np.unravel_index(
            np.flatnonzero(cosines >= min_cosine - _TOLERANCE), cosines.shape
        )
        is_linked = cosines[probe_idx, member_idx] >= min_cosine + _TOLERANCE
        probe_idx = probe_idx + start
        for borderline_idx in np.flatnonzero(~is_linked):
            u = vectors[probe_idx[borderline_idx]]
            v = vectors[member_idx[borderline_idx]]
            is_linked[borderline_idx] = (
                u @ v / math.sqrt((u @ u) * (v @ v)) >= min_cosine
            )
        # Shell members also probe their own shell, so keep one direction to avoid counting those pairs twice.
        is_linked &= ~in_home_cell[probe_idx] | (nodes[probe_idx] < nodes[member_idx])
        edges = np.stack([probe_idx[is_linked], member_idx[is_linked]])
        np.add.at(link_counts, edges.ravel(), duplicate_counts[edges[::-1].ravel()])
        roots = merge_stars(roots, edges)
    return pa.table(
        {"node": nodes, "links": link_counts, "centre": nodes[roots]}
    ).filter(link_counts > 0)


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return _rescale(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two, which preserves cosines and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * cosines).clip(0))

"""Counting and ranking the pairs of a node from lists of its partners, without a row for each pair.

A row of `lists` holds a node (`node`, `degree`, `flags`, `hubs`, `weights`) and one `packed` list. The node has
`common` items of that `weight` with each partner in it, or is `barred` from them. `flags` has a bit for each
of the most popular hubs, and `hubs` names the others. Nodes are bigints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larder.functions import varints
from larder.operators.measures import SimilarityMeasure
from larder.operators.ranking import top_per_group

# A task unpacks about this many bytes of lists at a time.
SLICE_BYTES = 256 * 1024

_PACKED_COLUMNS = ("gaps", "other_degrees", "other_flags", "hub_holders", "other_hubs")
_SUM_COLUMNS = {"common": "bigint", "coarse": "double", "fine": "double"}
_MAX_COLUMNS = {
    "degrees": "bigint",
    "hub_count": "bigint",
    "hub_weight": "double",
    "barred": "tinyint",
}

_Pairs = dict[str, np.ndarray]


def pack_partner_lists(lists: DataFrame) -> DataFrame:
    """Add to `partners`, at least one (node, degree, flags, hubs) in order, columns that hold each in a few bytes."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partners, offsets = _flatten_lists(batch["partners"])
            hubs, hub_offsets = _flatten_lists(partners.field("hubs"))
            nodes = partners.field("node").to_numpy()
            places = np.arange(len(nodes)) - np.repeat(offsets[:-1], np.diff(offsets))
            columns = [
                varints.encode_varints(
                    np.where(places == 0, nodes, np.diff(nodes, prepend=0)), offsets
                ),
                varints.encode_varints(partners.field("degree").to_numpy(), offsets),
                varints.encode_varints(partners.field("flags").to_numpy(), offsets),
                varints.encode_varints(
                    np.repeat(places, np.diff(hub_offsets)), hub_offsets[offsets]
                ),
                varints.encode_varints(hubs.to_numpy(), hub_offsets[offsets]),
            ]
            yield pa.record_batch(
                [*batch.columns, *columns],
                names=[*batch.schema.names, *_PACKED_COLUMNS],
            )

    return lists.mapInArrow(
        pack_batches,
        ", ".join(
            [lists.schema.toDDL(), *(f"{name} binary" for name in _PACKED_COLUMNS)]
        ),
    )


def find_top_partners(
    lists: DataFrame,
    measure: SimilarityMeasure,
    k: int,
    flag_weights: Sequence[float],
    tasks: int,
) -> DataFrame:
    """(node, rank, other, common, score): the `k` best of each node, found by the one task that gets its lists."""

    def rank_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_flags = _build_flag_lookups(flag_weights)
        held = []
        held_node = None
        for rows in _slice_batches(batches):
            nodes = rows["node"].to_numpy()
            # The last node may go on in the next slice.
            if complete := int(np.searchsorted(nodes, nodes[-1])):
                held.append(_unpack_pairs(rows[:complete], *by_flags))
            if held and nodes[-1] != held_node:
                yield _select_top_pairs(_aggregate_pairs(held), measure, k)
                held = []
            held.append(_unpack_pairs(rows[complete:], *by_flags))
            held_node = nodes[-1]
        if held:
            yield _select_top_pairs(_aggregate_pairs(held), measure, k)

    schema = "node bigint, rank int, other bigint, common bigint, weight double, degrees bigint"
    best = _repartition_lists(lists, tasks, "node").mapInArrow(rank_batches, schema)
    return best.selectExpr(
        "node", "rank", "other", "common", f"{measure.score} AS score"
    )


def find_top_partners_skewed(
    lists: DataFrame,
    measure: SimilarityMeasure,
    k: int,
    flag_weights: Sequence[float],
    tasks: int,
) -> DataFrame:
    """Like `best_partners`, for nodes with too many pairs for one task. Lists are dealt out by their `spread`."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_flags = _build_flag_lookups(flag_weights)
        return (
            pa.record_batch(_aggregate_pairs([_unpack_pairs(rows, *by_flags)]))
            for rows in _slice_batches(batches)
        )

    columns = {"node": "bigint", "other": "bigint", **_SUM_COLUMNS, **_MAX_COLUMNS}
    pairs = (
        _repartition_lists(lists, tasks, "spread")
        .mapInArrow(
            count_batches, ", ".join(f"{name} {kind}" for name, kind in columns.items())
        )
        .groupBy("node", "other")
        .agg(
            expr("sum(common) + max(hub_count) AS common"),
            expr("sum(coarse) + sum(fine) + max(hub_weight) AS weight"),
            expr("max(degrees) AS degrees"),
            expr("max(barred) AS barred"),
        )
        .filter("node != other AND barred = 0")
        .selectExpr("node", "other", "common", f"{measure.score} AS score")
    )
    return top_per_group(pairs, ["node"], [measure.best_first(), "other"], k)


def _repartition_lists(lists: DataFrame, tasks: int, key: str) -> DataFrame:
    own = ["node", "degree", "flags", "hubs", "weights", "common", "weight", "barred"]
    return (
        lists.repartition(tasks, key)
        .select(*own, *_PACKED_COLUMNS)
        .sortWithinPartitions("node")
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    offsets = lists.offsets.to_numpy()
    return lists.flatten(), offsets - offsets[0]


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in _PACKED_COLUMNS
        )
        starts = np.flatnonzero(_is_run_start(np.cumsum(sizes) // SLICE_BYTES))
        yield from (
            batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)])
        )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    return new


def _build_flag_lookups(flag_weights: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """The number and the weight of the hubs that each value of `flags` stands for."""
    counts = np.zeros(1, np.int64)
    weights = np.zeros(1)
    for weight in flag_weights:
        counts = np.append(counts, counts + 1)
        weights = np.append(weights, weights + weight)
    return counts, weights


def _unpack_pairs(
    rows: pa.RecordBatch, flag_counts: np.ndarray, flag_weights: np.ndarray
) -> _Pairs:
    """What each row adds to the pairs of its node, and the hubs that those pairs share."""
    gaps, offsets = varints.decode_varints(rows["gaps"])
    lengths = np.diff(offsets)
    totals = np.cumsum(gaps)

    def own(name: str, kind: type = np.int64) -> np.ndarray:
        return np.repeat(
            rows[name].to_numpy(zero_copy_only=False).astype(kind), lengths
        )

    # Summed in two halves, weights lose no digit, so a pair scores the same from both of its sides.
    weight = rows["weight"].to_numpy()
    coarse = np.rint(weight * 2**26) / 2**26
    flags = own("flags") & varints.decode_varints(rows["other_flags"])[0]
    hub_count = flag_counts[flags]
    hub_weight = flag_weights[flags]
    sharing, shared_weights = _find_shared_hubs(rows, offsets)
    np.add.at(hub_count, sharing, 1)
    np.add.at(hub_weight, sharing, shared_weights)
    return {
        "node": own("node"),
        "other": totals - np.repeat(totals[offsets[:-1]] - gaps[offsets[:-1]], lengths),
        "common": own("common"),
        "coarse": np.repeat(coarse, lengths),
        "fine": np.repeat(weight - coarse, lengths),
        "degrees": own("degree") + varints.decode_varints(rows["other_degrees"])[0],
        "hub_count": hub_count,
        "hub_weight": hub_weight,
        "barred": own("barred", np.int8),
    }


def _find_shared_hubs(
    rows: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each hub without a flag that a pair shares: the position of the pair, and the weight of the hub."""
    hubs, own_offsets = _flatten_lists(rows["hubs"])
    other_hubs, other_offsets = varints.decode_varints(rows["other_hubs"])
    own_rows, other_rows = (
        np.repeat(np.arange(len(rows)), np.diff(side))
        for side in (own_offsets, other_offsets)
    )
    codes = np.unique(np.append(hubs.to_numpy(), other_hubs), return_inverse=True)[1]
    keys = pa.array(codes * len(rows) + np.append(own_rows, other_rows))
    found = pc.index_in(keys[len(hubs) :], keys[: len(hubs)]).fill_null(-1).to_numpy()
    positions = offsets[other_rows] + varints.decode_varints(rows["hub_holders"])[0]
    return (
        positions[found >= 0],
        rows["weights"].flatten().to_numpy()[found[found >= 0]],
    )


def _aggregate_pairs(parts: Sequence[_Pairs]) -> _Pairs:
    """Each pair of `parts`, which come in the order of their nodes, once and in order."""
    pairs = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    new_node = _is_run_start(pairs["node"])
    other = pairs["other"]
    owner = np.cumsum(new_node)
    span = int(other.max()) - int(other.min()) + 1
    if span * (int(owner[-1]) + 1) < 2**63:
        # By a single key the lists are sorted runs, which only need merging.
        order = np.argsort(owner * span + (other - other.min()), kind="stable")
    else:
        order = np.lexsort((other, owner))
    new_pair = new_node | _is_run_start(other[order])
    repeats = np.flatnonzero(~new_pair)
    first = order[new_pair]
    again = order[repeats]
    into = repeats - np.arange(1, len(repeats) + 1)
    combined = {name: values[first] for name, values in pairs.items()}
    for name in (*_SUM_COLUMNS, *_MAX_COLUMNS):
        (np.add if name in _SUM_COLUMNS else np.maximum).at(
            combined[name], into, pairs[name][again]
        )
    return combined


def _select_top_pairs(
    pairs: _Pairs, measure: SimilarityMeasure, k: int
) -> pa.RecordBatch:
    allowed = np.flatnonzero((pairs["node"] != pairs["other"]) & (pairs["barred"] == 0))
    nodes = pairs["node"][allowed]
    terms = {
        "common": (pairs["common"] + pairs["hub_count"])[allowed],
        "weight": (pairs["coarse"] + pairs["fine"] + pairs["hub_weight"])[allowed],
        "degrees": pairs["degrees"][allowed],
    }
    best, ranks = _top_k_per_node(nodes, measure.sort_keys(terms), k)
    named = {
        "node": nodes[best],
        "rank": ranks.astype(np.int32),
        "other": pairs["other"][allowed[best]],
    }
    return pa.record_batch(
        named | {name: values[best] for name, values in terms.items()}
    )


def _top_k_per_node(
    nodes: np.ndarray, keys: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions and ranks of the `k` smallest `keys` of each of the sorted `nodes`; ties keep their order."""
    starts = np.flatnonzero(_is_run_start(nodes))
    counts = np.diff(starts, append=len(nodes))
    # Cut a node's keys into k pieces. Nothing beyond the largest of their minima can be among the first k.
    pieces = max(1, min(k, counts.max(initial=0)))
    cuts = starts[:, None] + counts[:, None] * np.arange(pieces) // pieces
    bars = np.minimum.reduceat(keys, cuts.ravel()).reshape(cuts.shape).max(axis=1)
    contenders = np.flatnonzero(keys <= np.repeat(bars, counts))
    owners = nodes[contenders]
    ranks = np.arange(1, len(owners) + 1) - np.searchsorted(owners, owners)
    return (
        contenders[np.lexsort((keys[contenders], owners))][ranks <= k],
        ranks[ranks <= k],
    )

"""Exact top-k node similarity based on shared items, robust to skew in item popularity.

The input, `links`, contains the distinct (`node`, `item`) edges of a bipartite graph. A self-join on
`item` would be quadratic in the size of the most popular item, so items are handled in two ways.

For a regular item, each of its nodes receives a packed list of all its nodes, so a node's pairs are counted
and ranked in one task and never shuffled. Hubs, items with more than `hub_size` nodes, skip this step.
Instead, each node stores its list of hubs (its profile), and the common hubs of a pair found through a
regular item come from intersecting the two profiles. That leaves pairs that share only hubs. Among
candidates that share the same hubs with a given node, the score depends at most on their degree, so the
top matches are the first few by degree and id. `_generate_profile_pairs` finds these without enumerating
the rest, and they are passed to the node as an additional list.

When nearly all profiles overlap in nearly every combination, no candidates can be pruned up front. Those
profiles are compared with a tiled join, and each task emits only the top matches per profile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import IntegralType

from larder.operators.measures import (
    SimilarityMeasure,
    intersection_size_sql,
    intersection_weight_sql,
)
from larder.operators.numbering import OrderedIdEncoder
from larder.operators.partners import (
    find_top_partners,
    find_top_partners_skewed,
    pack_partner_lists,
)
from larder.operators.ranking import top_per_group
from larder.plans.scratch import materialize, materialize_with_metrics, observe_metrics
from larder.plans.sizes import repartition_for_fan_out, estimate_num_partitions
from larder.plans.skew import skew_join, tiled_join

HUB_SIZE = 256
# Maximum hubs per profile, most popular first. Any remaining hubs are treated as regular items for that node.
MAX_PROFILE = 256
# Multiplier for the shortlist length when exclusions remove most of a node's candidates.
_SHORTLIST_GROWTH_FACTOR = 4
# Hubs are treated as regular items if together they produce no more pairs than this many minimum-size hubs.
_TOLERATED_HUBS = 16
# Number of most popular hubs that are encoded in a bitmask.
FLAGGED_HUBS = 16
# Nodes with more items or exclusions than this are skewed, so their pairs are counted across multiple tasks.
BUSY_DEGREE = 10_000
# Approximate number of nodes per chunk of an item's partner list.
_LIST_LENGTH = 256
# Estimated footprint of a packed list in a task, measured in narrow rows.
_LIST_CAPACITY_EXPR = "2 + size / 16"


def find_top_matches(
    links: DataFrame,
    measure: SimilarityMeasure,
    k: int,
    excluded: DataFrame | None = None,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Return (node, rank, other, common, score) for each node's top `k` matches that share an item with it.

    Ties are broken by the smaller `other`. `links` is read several times and should be materialized; its
    optional `weight` column overrides the item weights. `excluded` holds (node, other) in both directions.
    """
    node_type = links.schema["node"].dataType
    if not isinstance(node_type, IntegralType):
        return find_top_matches_by_name(links, measure, k, excluded, hub_size)
    links = links.withColumn("node", col("node").cast("bigint"))
    if excluded is not None:
        excluded = excluded.selectExpr(
            "bigint(node) AS node", "bigint(other) AS other"
        ).dropna()

    weight_sql = (
        "double(max(weight))"
        if "weight" in links.columns
        else "1 / ln(greatest(count(*), 2))"
    )
    items, observation = observe_metrics(
        links.groupBy("item").agg(
            count("*").alias("size"), expr(f"{weight_sql} AS item_weight")
        ),
        hub_pairs=expr(f"coalesce(sum(if(size > {hub_size}, pow(size, 2), 0)), 0)"),
        room=expr(
            f"coalesce(sum(if(size BETWEEN 2 AND {hub_size}, size * ({_LIST_CAPACITY_EXPR}), 0)), 0)"
        ),
    )
    large_items = items.filter(col("size") > min(hub_size, _LIST_LENGTH))
    large_items = materialize(
        large_items.withColumn("number", monotonically_increasing_id())
    )
    item_metrics = observation.get
    has_hubs = item_metrics["hub_pairs"] > _TOLERATED_HUBS * hub_size**2
    is_hub = expr(f"coalesce(size, 0) > {hub_size}") if has_hubs else lit(False)
    hubs = large_items.filter(is_hub)
    hubs_by_size = hubs.orderBy(desc("size"), desc("number"))
    flagged_hubs = dict(hubs_by_size.select("number", "item_weight").take(FLAGGED_HUBS))
    nodes, node_metrics = _build_node_profiles(links, hubs, excluded, measure, hub_size)

    sized_links = skew_join(
        links.filter("item IS NOT NULL"), large_items, "item", "left"
    )
    nodes_with_flags = _with_hub_flags(
        nodes.withColumn("profile", col("hubs")), list(flagged_hubs)
    )
    if node_metrics["full"]:
        members = skew_join(sized_links, nodes_with_flags, "node")
        members = members.withColumn(
            "deferred", is_hub & expr("array_contains(profile, number)")
        )
    else:
        # Profiles cover every hub link, so no partner lists are needed for hubs.
        members = skew_join(
            sized_links.filter(~is_hub), nodes_with_flags.drop("profile"), "node"
        )
        members = members.withColumn("deferred", lit(False))
    partner_lists = _build_item_lists(members, weight_sql)
    if has_hubs:
        nodes_with_hubs = nodes.filter("size(hubs) > 0")
        partner_lists = partner_lists.unionByName(
            _build_hub_lists(
                nodes_with_hubs, list(flagged_hubs), measure, k, excluded, hub_size
            )
        )
    if excluded is not None:
        busy = nodes.filter("busy") if node_metrics["busy"] else nodes.limit(0)
        partner_lists = partner_lists.unionByName(
            _build_exclusion_lists(excluded, busy)
        )

    num_partitions = estimate_num_partitions(
        links,
        item_metrics["room"] + node_metrics["exclusions"] + k * node_metrics["rows"],
    )
    ranking_args = measure, k, list(flagged_hubs.values()), num_partitions
    matches = find_top_partners(partner_lists.filter("NOT busy"), *ranking_args)
    if node_metrics["busy"]:
        matches = matches.unionByName(
            find_top_partners_skewed(partner_lists.filter("busy"), *ranking_args)
        )
    return matches.select(
        col("node").cast(node_type),
        "rank",
        col("other").cast(node_type),
        "common",
        "score",
    )


def find_top_matches_by_name(
    links: DataFrame,
    measure: SimilarityMeasure,
    k: int,
    excluded: DataFrame | None = None,
    hub_size: int = HUB_SIZE,
) -> DataFrame:
    """Run `find_top_matches` on non-integer node ids, encoding them as integers to keep shuffles small."""
    encoder = OrderedIdEncoder(links.select("node").distinct(), "node", ["node"])
    if excluded is not None:
        excluded = materialize(
            encoder.encode(encoder.encode(excluded, "node"), "other")
        )
    matches = find_top_matches(
        materialize(encoder.encode(links, "node")), measure, k, excluded, hub_size
    )
    return encoder.decode(matches, "node", "other")


def _build_node_profiles(
    links: DataFrame,
    hubs: DataFrame,
    excluded: DataFrame | None,
    measure: SimilarityMeasure,
    hub_size: int,
) -> tuple[DataFrame, dict]:
    """Return (node, degree, exclusions, busy, hubs, weights), where `hubs` is the profile, most popular first.

    Also returns metrics counting `busy` (skewed) nodes, `full` profiles and `exclusions`.
    """
    occurrences = links.selectExpr("node", "true AS linked")
    if excluded is not None:
        occurrences = occurrences.unionByName(
            excluded.selectExpr("node", "false AS linked")
        )
    nodes = occurrences.groupBy("node").agg(
        expr("count_if(linked) AS items"), expr("count_if(NOT linked) AS exclusions")
    )
    hub_links = skew_join(links.select("node", "item"), hubs, "item")
    top_hubs = top_per_group(
        hub_links, ["node"], [desc("size"), desc("number")], MAX_PROFILE
    )
    entries_expr = expr(
        "sort_array(collect_list(struct(size, number, item_weight)), false) AS entries"
    )
    profiles = top_hubs.groupBy("node").agg(entries_expr)
    # Each hub truncated from a full profile can add as many partners as the profile's last hub.
    max_item_size_sql = f"greatest(try_element_at(entries.size, {MAX_PROFILE}), {max(hub_size, HUB_SIZE)})"
    return materialize_with_metrics(
        nodes.filter("items > 0")
        .join(profiles, "node", "left")
        .selectExpr(
            "node",
            f"{'items' if measure.uses_degrees else '0L'} AS degree",
            "exclusions",
            f"greatest(items * {max_item_size_sql} / {HUB_SIZE}, exclusions) > {BUSY_DEGREE} AS busy",
            "coalesce(entries.number, array()) AS hubs",
            "coalesce(entries.item_weight, array()) AS weights",
        ),
        busy=count_if("busy"),
        full=count_if(size("hubs") == MAX_PROFILE),
        exclusions=expr("coalesce(sum(exclusions), 0)"),
    )


def _with_hub_flags(nodes: DataFrame, flagged_hubs: list[int]) -> DataFrame:
    """Move the `flagged_hubs` at the start of each profile into the `flags` bitmask."""
    flags_sql = (
        " + ".join(
            f"if(array_contains(hubs, {hub}L), {2**bit}, 0)"
            for bit, hub in enumerate(flagged_hubs)
        )
        or "0"
    )
    array_columns = [name for name in ("hubs", "weights") if name in nodes.columns]
    return nodes.selectExpr("*", f"{flags_sql} AS flags").withColumns(
        {
            name: expr(f"slice({name}, bit_count(flags) + 1, size({name}))")
            for name in array_columns
        }
    )


def _hub_overlap_sql(measure: SimilarityMeasure) -> tuple[str, str]:
    """Return SQL for the size and weight of the intersection of `hubs` and `other_hubs`."""
    return intersection_size_sql("hubs"), (
        intersection_weight_sql("hubs") if measure.uses_weights else "0D"
    )


def _build_item_lists(members: DataFrame, weight: str) -> DataFrame:
    """Attach packed lists of an item's nodes to each of its links.

    Pairs are omitted when both nodes have `deferred` the item to their profiles. `number`, `size` and
    `item_weight` are set only for items that may need multiple lists.
    """
    chunk = expr(f"pmod(xxhash64(node), ceil(size / {_LIST_LENGTH})) AS chunk")
    grouped = members.groupBy("item", "number", "deferred", chunk).agg(
        expr(f"coalesce(max(item_weight), {weight}) AS weight"),
        expr(
            "sort_array(collect_list(struct(node, degree, busy, flags, hubs, weights))) AS partners"
        ),
    )
    shared_items = grouped.filter(
        "number IS NOT NULL OR size(partners) > 1"
    ).selectExpr(
        "number", "deferred", "weight", "partners", "xxhash64(item, chunk) AS spread"
    )
    packed_lists, metrics = materialize_with_metrics(
        pack_partner_lists(shared_items), split=count("number")
    )
    # An unchunked list already contains every node of its item, so exploding it avoids a join.
    partner_lists = (
        packed_lists.filter("number IS NULL")
        .selectExpr("*", "inline(partners)")
        .drop("partners")
    )
    if metrics["split"]:
        chunked_lists = packed_lists.filter("number IS NOT NULL")
        # Only a node with a full profile can treat an item as regular while other nodes defer it.
        needs_all_lists = (
            f"NOT defers AND bit_count(flags) + size(hubs) = {MAX_PROFILE}"
        )
        query_nodes = chunked_lists.selectExpr(
            "number", "deferred AS defers", "inline(partners)"
        ).selectExpr(
            "* EXCEPT (defers)",
            f"explode(if({needs_all_lists}, array(false, true), array(false))) AS deferred",
        )
        partner_lists = partner_lists.unionByName(
            tiled_join(
                query_nodes, chunked_lists.drop("partners"), ["number", "deferred"]
            )
        )
    return partner_lists.drop("number", "deferred").selectExpr(
        "*", "1 AS common", "false AS barred"
    )


def _build_exclusion_lists(excluded: DataFrame, busy: DataFrame) -> DataFrame:
    """Encode each `excluded` partner as a single-element packed list with `barred` set."""
    default_fields = [
        "0L AS degree",
        "0 AS flags",
        "CAST(array() AS ARRAY<BIGINT>) AS hubs",
    ]
    exclusion_lists = skew_join(
        excluded, busy.select("node", "busy"), "node", "left"
    ).selectExpr(
        "node",
        "busy IS NOT NULL AS busy",
        "other AS spread",
        f"array(struct(other AS node, {', '.join(default_fields)})) AS partners",
    )
    zero_contribution = [
        "CAST(array() AS ARRAY<DOUBLE>) AS weights",
        "0 AS common",
        "0D AS weight",
    ]
    return (
        pack_partner_lists(exclusion_lists)
        .drop("partners")
        .selectExpr("*", *default_fields, *zero_contribution, "true AS barred")
    )


def _build_hub_lists(
    nodes: DataFrame,
    flagged_hubs: list[int],
    measure: SimilarityMeasure,
    k: int,
    excluded: DataFrame | None,
    hub_size: int,
) -> DataFrame:
    """Build packed lists containing at least each node's top `k` matches by hub overlap alone.

    These lists only supply candidates; they do not add to a pair's count of common items.
    """
    query_nodes = nodes
    length = k + 1 if excluded is None else 2 * k + 1
    results = []
    while True:
        shortlists = _build_shortlists(
            nodes, query_nodes, measure, length, hub_size
        ).selectExpr(
            "hubs AS profile",
            "other AS node",
            "other_degree AS degree",
            "other_hubs AS hubs",
        )
        grouped = (
            _with_hub_flags(shortlists, flagged_hubs)
            .groupBy(
                "profile",
                expr(f"pmod(xxhash64(node), ceil({length} / {_LIST_LENGTH})) AS chunk"),
            )
            .agg(
                expr(
                    "sort_array(collect_list(struct(node, degree, flags, hubs))) AS partners"
                )
            )
        )
        nodes_with_flags = _with_hub_flags(
            query_nodes.withColumn("profile", col("hubs")), flagged_hubs
        )
        partner_lists = skew_join(
            nodes_with_flags, materialize(pack_partner_lists(grouped)), "profile"
        ).selectExpr(
            "*",
            "xxhash64(node, chunk) AS spread",
            "0 AS common",
            "0D AS weight",
            "false AS barred",
        )
        results.append(partner_lists.drop("profile", "chunk", "partners", "exclusions"))
        if excluded is None:
            break
        pairs_to_check = partner_lists.filter(
            col("exclusions") >= length - k
        ).selectExpr("node", "explode(partners.node) AS other")
        excluded_counts = (
            pairs_to_check.join(excluded, ["node", "other"], "left_semi")
            .groupBy("node")
            .count()
        )
        query_nodes, metrics = materialize_with_metrics(
            nodes.join(
                excluded_counts.filter(col("count") >= length - k), "node", "left_semi"
            )
        )
        if not metrics["rows"]:
            break
        length *= _SHORTLIST_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, results)


def _build_shortlists(
    nodes: DataFrame,
    query_nodes: DataFrame,
    measure: SimilarityMeasure,
    length: int,
    hub_size: int,
) -> DataFrame:
    """Return (hubs, other, other_degree, other_hubs) candidates for each profile in `query_nodes`.

    The candidates include the profile's top `length` matches.
    """
    top_nodes = materialize(
        top_per_group(
            nodes.drop("exclusions", "busy"), ["hubs"], ["degree", "node"], length
        )
    )
    query_profiles = query_nodes.selectExpr("hubs", "true AS asks").distinct()
    # Each profile is identified by the id of its first node.
    profiles = materialize(
        top_nodes.filter("rank = 1")
        .drop("rank")
        .join(query_profiles, "hubs", "left")
        .fillna(False, "asks")
    )
    pairs = _generate_profile_pairs(profiles, measure, length, max(hub_size, length))
    pairs = skew_join(
        pairs.distinct(), profiles.select("node", "hubs", "weights"), "node"
    )
    pairs = skew_join(
        pairs, profiles.selectExpr("node AS other", "hubs AS other_hubs"), "other"
    )
    other_nodes = top_nodes.selectExpr(
        "hubs AS other_hubs", "node AS other", "degree AS other_degree"
    )
    candidates = skew_join(
        _compute_hub_overlap(pairs, measure, "hubs", "other_hubs"),
        other_nodes,
        "other_hubs",
    )
    return _prune_candidates(candidates, "hubs", measure, length).drop(
        "common", "weight"
    )


def _compute_hub_overlap(
    pairs: DataFrame, measure: SimilarityMeasure, *columns: str
) -> DataFrame:
    hub_count, hub_weight = _hub_overlap_sql(measure)
    return pairs.selectExpr(
        *columns, f"bigint({hub_count}) AS common", f"{hub_weight} AS weight"
    )


def _prune_candidates(
    candidates: DataFrame, group_key: str, measure: SimilarityMeasure, length: int
) -> DataFrame:
    """Keep the (other, other_degree, common, weight) rows that can rank in the top `length` per `group_key`.

    The result holds for any degree of the query node.
    """
    if measure.uses_degrees:
        top_candidates = top_per_group(
            candidates, [group_key, "common"], ["other_degree", "other"], length
        )
    else:
        scored = candidates.withColumn("score", expr(measure.score))
        top_candidates = top_per_group(
            scored, [group_key], [measure.best_first(), "other"], length
        )
    return top_candidates.select(*candidates.columns)


def _generate_profile_pairs(
    profiles: DataFrame, measure: SimilarityMeasure, length: int, max_group_size: int
) -> DataFrame:
    """Pair each query profile (`asks` is true) with the profiles that may contain its top `length` matches.

    Returns (node, other), possibly with duplicates.

    Profiles that contain a given set of hubs form a group. Groups of up to `max_group_size` are compared
    exhaustively. In larger groups, each profile is paired only with the first `length` by degree and id. Any
    later profile can only qualify by sharing another hub, so the group is split on one more hub and the process
    repeats. A group is not split if its profiles are so similar that splitting would only multiply the work.
    """
    hubs = profiles.select("node", "hubs")
    members_to_split = profiles.selectExpr(
        "node", "degree", "asks", "slice(hubs, 1, 0) AS shared", "0 AS passed"
    )
    members, groups, metrics = _split_groups(members_to_split, hubs, max_group_size)
    exhaustive_dfs = []
    pair_dfs = [profiles.filter("asks").selectExpr("node", "node AS other")]
    while True:
        exhaustive_dfs.append(
            skew_join(
                members,
                groups.filter(col("count") <= max_group_size),
                "shared",
                "left_semi",
            )
        )
        if not metrics["crowded"]:
            break
        large_groups = groups.filter(col("count") > max_group_size)
        members_to_split = materialize(
            skew_join(members, large_groups, "shared", "left_semi")
        )
        top_members = top_per_group(
            members_to_split, ["shared"], ["degree", "node"], length
        ).selectExpr("shared", "node AS other")
        pair_dfs.append(
            skew_join(
                repartition_for_fan_out(members_to_split.filter("asks"), "node"),
                top_members,
                "shared",
            ).select("node", "other")
        )

        members, groups, metrics = _split_groups(members_to_split, hubs, max_group_size)
        if metrics["crowded"]:
            parent_key = expr("slice(shared, 1, size(shared) - 1)")
            split_costs = groups.groupBy(parent_key.alias("shared")).agg(
                F.sum("work").alias("work_if_split")
            )
            dense_groups = materialize(
                large_groups.join(split_costs, "shared")
                .filter("work_if_split > 4 * work")
                .select("shared")
            )
            exhaustive_dfs.append(
                skew_join(members_to_split, dense_groups, "shared", "left_semi")
            )
            groups = skew_join(
                groups.withColumn("parent", parent_key),
                dense_groups.toDF("parent"),
                "parent",
                "left_anti",
            )
    exhaustive_members = skew_join(
        reduce(DataFrame.unionByName, exhaustive_dfs).select("shared", "node"),
        profiles,
        "node",
    )
    return reduce(
        DataFrame.unionByName,
        [
            *pair_dfs,
            _find_top_matches_in_groups(
                materialize(exhaustive_members), measure, length
            ),
        ],
    )


def _find_top_matches_in_groups(
    members: DataFrame, measure: SimilarityMeasure, length: int
) -> DataFrame:
    """Return the top (node, other) pairs from comparing each query profile with every member of its groups.

    Two profiles may share many groups. The pair is counted only in the group keyed by their first common hubs,
    so tasks see no duplicate pairs and can prune to the top matches before the shuffle.
    """
    other_members = members.selectExpr(
        "shared", "node AS other", "degree AS other_degree", "hubs AS other_hubs"
    )
    # Hubs that precede the last hub of the group key but are not part of the key.
    skipped_hubs_sql = "array_except(slice({0}, 1, int(array_position({0}, element_at(shared, -1)))), shared) AS {0}_skipped"
    join_sides = members.filter("asks").drop("degree", "asks"), other_members
    join_sides = (
        side.selectExpr("*", skipped_hubs_sql.format(name))
        for side, name in zip(join_sides, ("hubs", "other_hubs"))
    )
    pairs = tiled_join(*join_sides, ["shared"]).filter(
        "NOT arrays_overlap(hubs_skipped, other_hubs_skipped)"
    )
    candidates = _compute_hub_overlap(pairs, measure, "node", "other", "other_degree")
    return _prune_candidates(candidates, "node", measure, length).select(
        "node", "other"
    )


def _split_groups(
    members: DataFrame, hubs: DataFrame, max_group_size: int
) -> tuple[DataFrame, DataFrame, dict]:
    """Extend each member's `shared` key by one hub, emitting a row for each hub after the `passed` offset.

    Returns the new members, the groups (shared, count, work) that have a query profile and at least one other
    member, and metrics in which `crowded` counts the groups larger than `max_group_size`.
    """
    exploded = skew_join(
        repartition_for_fan_out(members, "node"), hubs, "node"
    ).selectExpr("*", "posexplode(slice(hubs, passed + 1, size(hubs)))")
    members = materialize(
        exploded.selectExpr(
            "node",
            "degree",
            "asks",
            "array_append(shared, col) AS shared",
            "passed + pos + 1 AS passed",
        )
    )
    cost_expr = expr("1D * count_if(asks) * count(*) AS work")
    groups = (
        members.groupBy("shared")
        .agg(count("*").alias("count"), cost_expr)
        .filter("count > 1 AND work > 0")
    )
    return members, *materialize_with_metrics(
        groups, crowded=count_if(col("count") > max_group_size)
    )

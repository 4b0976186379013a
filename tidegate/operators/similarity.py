"""Exact set similarity join using prefix filtering on the rarest items (Xiao et al., 2008)."""

from pyspark.sql import DataFrame

from tidegate.operators.aggregates import Sum
from tidegate.operators.frames import aggregate_by
from tidegate.operators.keyed import lookup_join
from tidegate.operators.ordered import OrderedRows
from tidegate.sinks.folders import ScratchDir, materialize

# Items with identical owners form an item group, identified by owner count and a 128-bit hash.
_OWNER_SET_SIGNATURE = {
    "n_owners": "count(*)",
    "hash_1": "bit_xor(xxhash64(1, owner))",
    "hash_2": "bit_xor(xxhash64(2, owner))",
}


def _add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in ("owner", "size", "reach")}
    )


def _group_shared_items(owner_items: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's shared item groups.

    ``reach`` counts the owner's items in that group and in all more frequent groups.
    """
    with ScratchDir(owner_items.sparkSession) as scratch:
        owner_items = scratch.keep(owner_items)
        with_signatures = lookup_join(
            owner_items,
            aggregate_by(owner_items, ["item"], **_OWNER_SET_SIGNATURE),
            ["item"],
        )
        item_groups = scratch.keep(
            aggregate_by(
                with_signatures, ["owner", *_OWNER_SET_SIGNATURE], n_items="count(*)"
            )
        )
        rarest_first = OrderedRows.of(
            item_groups, ["owner"], list(_OWNER_SET_SIGNATURE)
        ).scan(through={"so_far": Sum("n_items")}, after={"rest": Sum("n_items")})
        with_sizes = rarest_first.rows.selectExpr(
            *item_groups.columns, "so_far + rest AS size", "n_items + rest AS reach"
        )
        return materialize(with_sizes.where(f"n_owners > 1 AND size >= {min_size}"))


def _generate_candidate_pairs(item_groups: DataFrame, threshold: float) -> DataFrame:
    """Return pairs per item group that could meet ``threshold`` if they share no rarer group."""
    prefixes = item_groups.where(f"reach / size >= {threshold}").drop("n_items")
    max_overlap = "least(reach_a, reach_b)"
    return lookup_join(
        _add_side_suffix(prefixes, "a"),
        _add_side_suffix(prefixes, "b"),
        list(_OWNER_SET_SIGNATURE),
        "inner",
    ).where(
        f"owner_a < owner_b AND {max_overlap} / (size_a + size_b - {max_overlap}) >= {threshold}"
    )


def find_similar_sets(
    owner_items: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs ``owner_a < owner_b`` with ``jaccard`` similarity of at least ``threshold``.

    ``owner_items`` holds distinct ``(owner, item)`` rows. Items with the same owners are joined as
    one group, so identical sets generate each pair only once. Sets are never collected into arrays,
    so an owner may have any number of items. The caller must filter out very frequent items.
    """
    item_groups = _group_shared_items(owner_items, min_size)
    pair_cols = ["owner_a", "owner_b", "size_a", "size_b"]
    candidates = (
        _generate_candidate_pairs(item_groups, threshold)
        .selectExpr(*pair_cols)
        .distinct()
    )
    group_counts = item_groups.drop("size", "reach")
    with_groups_a = lookup_join(
        candidates, _add_side_suffix(group_counts, "a"), ["owner_a"], "inner"
    )
    shared_groups = lookup_join(
        with_groups_a,
        _add_side_suffix(group_counts, "b"),
        ["owner_b", *_OWNER_SET_SIGNATURE],
        "left_semi",
    )
    scored = aggregate_by(
        shared_groups,
        pair_cols,
        jaccard="sum(n_items) / (size_a + size_b - sum(n_items))",
    )
    return scored.where(f"jaccard >= {threshold}").selectExpr(
        "owner_a", "owner_b", "jaccard"
    )

"""Bipartite graph projections: shared group counts, top co-occurring partners, and set similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from propgraph.operators.joins import skew_join, tiled_join
from propgraph.operators.ordering import top_n_per_group, with_global_index
from propgraph.workspace import materialize, write_scratch_table

# Pairs are never enumerated for groups above this size. The threshold affects performance only, not results.
LARGE_GROUP_THRESHOLD = 512

# Floating-point tolerance, so that a bound such as 0.1 * 30 is not rounded up past its exact integer value.
_EPSILON = 1e-9


def shared_group_counts(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Count the shared groups (``n_groups``) of each pair of members ``src`` < ``dst`` that share at least one.

    ``memberships`` must be deduplicated and materialized. Every pair is part of the output, so a group of
    n members costs O(n^2); a tiled join distributes its pairs across tasks.
    """
    left, right = (
        memberships.select(group_col, col(member_col).alias(endpoint))
        for endpoint in ("src", "dst")
    )
    pairs = tiled_join(left, right, group_col).filter(col("src") < col("dst"))
    return pairs.groupBy("src", "dst").agg(count("*").alias("n_groups"))


def largest_groups(memberships: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each ``member`` with its ``largest`` group. ``sizes`` has the columns ``group`` and ``count``."""
    largest = F.max(struct("count", "group"))["group"].alias("largest")
    return skew_join(memberships, sizes, "group").groupBy("member").agg(largest)


def split_by_group_size(
    memberships: DataFrame, size_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split materialized memberships into groups up to ``size_threshold`` and larger groups (None if there are none)."""
    large_groups = (
        memberships.groupBy("group").count().filter(col("count") > size_threshold)
    )
    large_groups = write_scratch_table(large_groups.select("group"), n=count("*"))
    if not large_groups.figures["n"]:
        return memberships, None
    small, large = (
        materialize(skew_join(memberships, large_groups.rows, "group", how))
        for how in ("anti", "semi")
    )
    return small, large


def label_equivalent_members(memberships: DataFrame) -> DataFrame:
    """Assign each ``member`` a hash ``label`` shared by all members of exactly the same groups."""
    return memberships.groupBy("member").agg(bit_xor(xxhash64("group")).alias("label"))


def top_cooccurring_partners(
    memberships: DataFrame, partners: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``partner`` ids per ``member``, excluding itself, ranked (``place``) by shared ``n_groups``.

    Both inputs must be materialized, with distinct rows of ``group`` and ``member`` or ``partner``. Ties are
    broken by lowest id.

    The result is exact even though no member is joined to its entire largest group. Partners that share any
    other group are found through that group. The rest all tie, so only their lowest ids can rank within the limit.
    """
    largest = materialize(
        largest_groups(memberships, partners.groupBy("group").count())
    )
    other_groups = skew_join(memberships, largest, "member").filter(
        col("group") != col("largest")
    )
    other_group_pairs = tiled_join(other_groups, partners, "group").select(
        "member", "partner", "largest", lit(1).alias("n")
    )
    # Take one more than the limit, because the member itself may be among them.
    lowest_ids = top_n_per_group(
        partners, "group", ["partner"], limit + 1
    ).withColumnRenamed("group", "largest")
    largest_group_pairs = skew_join(largest, lowest_ids, "largest").select(
        "member", "partner", "largest", lit(0)
    )
    candidates = (
        other_group_pairs.union(largest_group_pairs)
        .filter(col("member") != col("partner"))
        .groupBy("member", "partner", "largest")
        .agg(F.sum("n").alias("n_lesser"))
    )
    partner_groups = partners.select(
        "partner", col("group").alias("largest"), lit(1).alias("n_largest")
    )
    pair_counts = skew_join(
        candidates, partner_groups, ["partner", "largest"], "left"
    ).select(
        "member",
        "partner",
        (col("n_lesser") + coalesce("n_largest", lit(0))).alias("n_groups"),
    )
    top_partners = top_n_per_group(
        pair_counts, "member", [desc("n_groups"), "partner"], limit
    )
    return top_partners.select("member", "place", "partner", "n_groups")


def find_similar_sets(
    elements: DataFrame, min_jaccard: float, min_shared: int = 1
) -> DataFrame:
    """Return all pairs of similar sets ``set_a`` < ``set_b``, with ``n_shared`` and ``jaccard``.

    ``elements`` holds distinct pairs of ``set_id`` and ``element``. The result is exact and uses prefix
    filtering (Xiao et al., 2008): with each set sorted rarest element first, two sets that share k
    elements share one outside the last k - 1 of each. Only those prefixes are joined to find
    candidates, so an element that appears in a third of all sets generates no pairs by itself.
    """
    elements = materialize(elements)
    ranked = _rank_by_rarity(elements)
    probes = tiled_join(
        _candidate_pairs(ranked, min_jaccard, min_shared), elements, "set_id"
    )
    n_shared = col("n_shared")
    return (
        skew_join(
            probes,
            elements.withColumnRenamed("set_id", "other_id"),
            ["other_id", "element"],
            "semi",
        )
        .withColumns(
            {
                "set_a": least("set_id", "other_id"),
                "set_b": greatest("set_id", "other_id"),
            }
        )
        .groupBy("set_a", "set_b", "sizes")
        .agg(count("*").alias("n_shared"))
        .select(
            "set_a",
            "set_b",
            n_shared,
            (n_shared / (col("sizes") - n_shared)).alias("jaccard"),
        )
        .filter((n_shared >= min_shared) & (col("jaccard") >= min_jaccard))
    )


def _rank_by_rarity(elements: DataFrame) -> DataFrame:
    """Return each set's shared elements with the set's ``size`` and the suffix length ``rest``.

    Elements are ordered rarest first, and the suffix includes the element itself.
    """
    # An element found in only one set counts towards that set's size but can never be shared.
    frequencies = (
        elements.groupBy("element")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    ordered = with_global_index(
        skew_join(elements, frequencies, "element"),
        ["set_id", "frequency", "element"],
        "position",
    )
    sizes = elements.groupBy("set_id").agg(count("*").alias("size"))
    set_stats = (
        ordered.groupBy("set_id")
        .agg(F.max("position").alias("last"))
        .join(sizes, "set_id")
    )
    suffix_length = col("last") - col("position") + 1
    return skew_join(ordered, set_stats, "set_id").select(
        "element", "set_id", "size", suffix_length.alias("rest")
    )


def _candidate_pairs(
    ranked: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Materialize the pairs of sets whose prefixes overlap, with ``other_id`` at least as large a set as ``set_id``."""

    def can_reach_overlap(suffix_length: Column, min_overlap: Column) -> Column:
        return (suffix_length >= min_shared) & (suffix_length + _EPSILON >= min_overlap)

    size = col("size")
    other_size = col("other_size")
    # The overlap of two similar sets is at least this fraction of the sum of their sizes.
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    prefixes = materialize(
        ranked.filter(can_reach_overlap(col("rest"), min_jaccard * size))
    )
    short_prefixes = prefixes.filter(
        can_reach_overlap(col("rest"), 2 * overlap_ratio * size)
    )
    return materialize(
        tiled_join(
            short_prefixes,
            prefixes.toDF("element", "other_id", "other_size", "other_rest"),
            "element",
        )
        .filter(
            (size < other_size)
            | ((size == other_size) & (col("set_id") < col("other_id")))
        )
        .filter(
            can_reach_overlap(
                least("rest", "other_rest"), overlap_ratio * (size + other_size)
            )
        )
        .select("set_id", "other_id", (size + other_size).alias("sizes"))
        .distinct()
    )

"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021).

1. Collapse exact duplicates into one node, keeping only the shingles (tokens) shared with another node.
2. Partition similar nodes into groups of bounded size, and store each group with the union of its tokens.
3. Look up each group's rarest tokens in the token-group matrix to find candidate group pairs.
4. Use a query's overlap with the union as an upper bound on its overlap with each member. Compare it with
   individual members only if that bound reaches the threshold.

Grouping affects only performance, and no step materializes document pairs. A large cluster (family) of
distinct near-duplicates may span many groups. Counting its links takes a matrix multiplication for each pair
of those groups, which is quadratic but distributed across executors. Deduplication does not need link counts,
so it skips comparisons between groups already known to be connected.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    asc_nulls_last,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from propgraph.algorithms.components import connected_components
from propgraph.llm.corpus import content_key, checkpoint_step, text_or_empty
from propgraph.llm.shingles import map_counted_sets
from propgraph.llm.token_groups import (
    LINK_SCHEMA,
    SET_SCHEMA,
    describe_sets,
    open_groups,
)
from propgraph.operators.frames import column
from propgraph.operators.joins import hint_shuffle_join, skew_join, tiled_join
from propgraph.operators.ordering import top_n_per_group
from propgraph.workspace import Saved

GROUP_TOKENS = 1 << 18
GROUP_MEMBERS = 1 << 10

# Up to this many salt buckets (parts) per signature, comparing them all is cheaper than running a second pass.
_FEW_PARTS_THRESHOLD = 16


def cluster_by_jaccard(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Cluster near-duplicates, returning each document's id, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at least
    ``threshold``; shingles are compared as 64-bit hashes. ``component_id`` is the minimum id in the document's
    connected component, including its own, and is null only if all those ids are null. ``n_links`` counts the
    other rows linked to the document, including exact duplicates. Null texts and texts without words have no
    links. Texts are never truncated. Other columns are ignored, and an empty input returns no rows.
    """
    threshold_ratio = _validate_threshold(width, threshold)
    sets = _build_shingle_sets(docs, text, width, threshold_ratio)
    groups = _group_similar(
        sets.rows.withColumn("family", lit(None).cast("bigint")), group_tokens
    )
    links = _compare_groups(
        groups, _candidate_group_pairs(groups.rows), threshold_ratio
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = when(
        col("size") > 0, coalesce("n_links", lit(0)) + col("copies") - 1
    ).otherwise(0)
    texts = _label_texts(sets, links).join(link_counts, "node", "left")
    texts = texts.select(
        "text_key",
        "size",
        coalesce("label", "node").alias("label"),
        n_links.alias("n_links"),
    )

    joined = skew_join(
        docs.select(column(id_column).alias("id"), content_key(text_or_empty(text))),
        texts,
        "text_key",
    )
    members = checkpoint_step(joined.drop("text_key")).rows
    component_ids = members.groupBy("label").agg(F.min("id").alias("least"))
    return skew_join(members, component_ids, "label").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        when(col("size") > 0, col("least")).otherwise(col("id")).alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Keep the row with the minimum id in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Null ids sort last, ties are broken by text hash, and duplicate rows are reduced to one. All rows without words
    are kept, including null texts. Supports texts of any length, arbitrary extra columns and empty input.
    """
    threshold_ratio = _validate_threshold(width, threshold)
    sets = _build_shingle_sets(docs, text, width, threshold_ratio)
    texts = _label_texts(
        sets, _connecting_links(sets.rows, threshold_ratio, group_tokens)
    )
    texts = checkpoint_step(
        texts.filter(isnotnull("label")).select("text_key", "label")
    ).rows

    content = text_or_empty(text)
    has_words = content.rlike(r"[^\x20\x09-\x0D]")
    keyed_docs = docs.filter(has_words).select(
        struct("*"), column(id_column), content_key(content)
    )
    keyed_docs = keyed_docs.toDF("doc", "id", "text_key")
    members = skew_join(keyed_docs.drop("doc"), texts, "text_key")
    canonical = members.groupBy("label").agg(
        F.min(struct(isnull("id"), "id", "text_key")).alias("first")
    )
    duplicate_keys = (
        skew_join(texts, canonical, "label")
        .filter(col("text_key") != col("first.text_key"))
        .select("text_key")
    )
    # Documents are shuffled once: exact duplicates are dropped before and after, and the join reuses the partitioning.
    distinct_docs = top_n_per_group(keyed_docs, "text_key", [asc_nulls_last("id")], 1)
    deduplicated = distinct_docs.join(
        checkpoint_step(duplicate_keys).rows, "text_key", "anti"
    )
    return deduplicated.select("doc.*").union(docs.filter(~has_words))


def _validate_threshold(width: int, threshold: float) -> Fraction:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_shingle_sets(
    docs: DataFrame, text: str, width: int, threshold: Fraction
) -> Saved:
    distinct_texts = docs.groupBy(text_or_empty(text).alias("text")).agg(
        count("*").alias("copies")
    )
    nodes = distinct_texts.select(
        "*", monotonically_increasing_id().alias("node"), content_key(col("text"))
    )
    texts = checkpoint_step(nodes, n_bytes=F.sum(octet_length("text")))
    sets = map_counted_sets(
        texts.rows,
        texts.figures["n_bytes"] or 0,
        width,
        partial(describe_sets, threshold),
        SET_SCHEMA,
    )
    return checkpoint_step(sets, replacing=texts)


def _group_capacity_fraction(group_tokens: int) -> Column:
    return greatest(size("tokens") / group_tokens, lit(1 / GROUP_MEMBERS))


def _group_similar(sets: DataFrame, group_tokens: int) -> Saved:
    """Return one row per ``group`` with its ``members`` and their token ``union``, ``probes`` and ``leads``.

    Sets are grouped by ``family``, falling back to signature, and salted into enough buckets (``part``) to keep
    each group near the size limits. Sets that cannot have a link are excluded.
    """
    sets = sets.filter(col("n_probes") > 0).withColumn(
        "signature", coalesce("family", "signature")
    )
    n_parts = ceil(F.sum(_group_capacity_fraction(group_tokens))).alias("n_parts")
    oversized = checkpoint_step(
        sets.groupBy("signature").agg(n_parts).filter(col("n_parts") > 1)
    )
    salt = pmod(xxhash64("node"), coalesce("n_parts", lit(1)))
    salted = skew_join(sets, oversized.rows, "signature", "left").withColumn(
        "part", salt
    )
    groups = salted.groupBy("signature", "family", "part").agg(
        F.min("node").alias("group"),
        collect_list(struct("node", "copies", "size", "tokens")).alias("members"),
        array_distinct(flatten(collect_list(F.slice("tokens", 1, "n_probes")))).alias(
            "probes"
        ),
        array_distinct(flatten(collect_list(F.slice("tokens", 1, "n_leads")))).alias(
            "leads"
        ),
    )
    token_union = sort_array(array_distinct(flatten("members.tokens")))
    return checkpoint_step(
        groups.withColumn("union", token_union),
        replacing=oversized,
        last_part=F.max("part"),
    )


def _candidate_group_pairs(groups: DataFrame) -> DataFrame:
    """Return group pairs, with ``guest < group``, where a lead token of one is a probe token of the other."""
    exploded = groups.select(
        "group",
        size("leads").alias("n_leads"),
        posexplode(array_union("leads", "probes")),
    )
    matrix = exploded.select(
        col("col").alias("token"),
        "group",
        (col("pos") < col("n_leads")).alias("is_lead"),
    )
    joins_groups = (F.min("group") < F.max("group")) & bool_or("is_lead")
    shared_tokens = (
        matrix.groupBy("token")
        .agg(joins_groups.alias("joins_groups"))
        .filter("joins_groups")
        .select("token")
    )
    postings = checkpoint_step(
        skew_join(matrix, hint_shuffle_join(shared_tokens), "token", "semi").distinct()
    )

    leads = postings.rows.filter("is_lead").select("token", col("group").alias("other"))
    matches = tiled_join(leads, postings.rows.drop("is_lead"), "token").filter(
        col("group") != col("other")
    )
    pairs = matches.select(
        greatest("group", "other").alias("group"),
        least("group", "other").alias("guest"),
    )
    return checkpoint_step(pairs.distinct(), replacing=postings).rows


def _compare_groups(groups: Saved, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``LINK_SCHEMA`` rows for links within groups and across ``pairs``, replacing the ``groups`` checkpoint."""
    targets = groups.rows.select("group", "members", "union")
    queries = targets.select("group", "members").toDF("guest", "queries")
    comparisons = skew_join(
        skew_join(pairs, queries, "guest"), targets, "group"
    ).select("queries", "members", "union")
    comparisons = comparisons.unionByName(
        targets.drop("group"), allowMissingColumns=True
    )
    links = comparisons.mapInArrow(partial(open_groups, threshold), LINK_SCHEMA)
    return checkpoint_step(
        links.groupBy("node", "leader").agg(F.sum("n_links").alias("n_links")),
        replacing=groups,
    ).rows


def _connecting_links(
    sets: DataFrame, threshold: Fraction, group_tokens: int
) -> DataFrame:
    """Return enough ``LINK_SCHEMA`` rows to preserve the connected components. Their link counts are not meaningful.

    The first pass compares one salt bucket per signature with other groups, and pairs its remaining buckets in a tree
    rooted at that bucket. Components that exceed one group's capacity become families. The second pass compares all
    candidate group pairs except those within the same family.
    """
    groups = _group_similar(
        sets.withColumn("family", lit(None).cast("bigint")), group_tokens
    )
    if (groups.figures["last_part"] or 0) < _FEW_PARTS_THRESHOLD:
        return _compare_groups(groups, _candidate_group_pairs(groups.rows), threshold)
    pairs = _candidate_group_pairs(groups.rows.filter(col("part") == 0))
    parents = groups.rows.select("signature", "part", col("group").alias("guest"))
    children = groups.rows.filter(col("part") > 0).withColumn(
        "part", shiftright("part", 1)
    )
    initial_links = _compare_groups(
        groups,
        pairs.union(
            children.join(parents, ["signature", "part"]).select(*pairs.columns)
        ),
        threshold,
    )

    labelled = sets.join(_label_components(initial_links), "node", "left")
    component_sizes = labelled.groupBy("label").agg(
        F.sum(_group_capacity_fraction(group_tokens)).alias("share")
    )
    families = checkpoint_step(
        component_sizes.filter(col("share") > 1).select(
            "label", col("label").alias("family")
        )
    ).rows
    groups = _group_similar(
        skew_join(labelled, families, "label", "left"), group_tokens
    )
    keyed_groups = groups.rows.withColumn("side", coalesce("family", "group"))
    pairs = _candidate_group_pairs(
        keyed_groups.select(col("side").alias("group"), "probes", "leads")
    )
    for endpoint in ("group", "guest"):
        group_lookup = keyed_groups.select("side", col("group").alias(endpoint))
        expanded = tiled_join(
            pairs.withColumnRenamed(endpoint, "side"), group_lookup, "side"
        )
        pairs = checkpoint_step(expanded.drop("side")).rows
    return initial_links.union(_compare_groups(groups, pairs, threshold))


def _label_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the minimum node id in its connected component as ``label``."""
    edges = (
        links.filter(col("node") != col("leader"))
        .select("node", "leader")
        .toDF("src", "dst")
    )
    return (
        connected_components(edges)
        .select("node_id", "component_id")
        .toDF("node", "label")
    )


def _label_texts(sets: Saved, links: DataFrame) -> DataFrame:
    """Return each set's ``node``, ``text_key``, ``copies``, ``size`` and component ``label`` (null if unlinked).

    Replaces the ``sets`` checkpoint.
    """
    nodes = checkpoint_step(
        sets.rows.select("node", "text_key", "copies", "size"), replacing=sets
    ).rows
    return nodes.join(_label_components(links), "node", "left")

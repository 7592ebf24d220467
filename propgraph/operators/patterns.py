"""Pattern matching on a property graph, implemented as a chain of joins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, bool_or, col, lit

from propgraph.model import PropertyGraph
from propgraph.operators.frames import explode_variants, union_all
from propgraph.operators.joins import skew_join, tiled_join
from propgraph.workspace import materialize


@dataclass(frozen=True)
class Link:
    """A relationship between the pattern nodes ``start`` and ``end``, optionally restricted to ``types``.

    Its ``edge_id`` appears in the result if the link has a ``name``.
    """

    start: str
    end: str
    types: Sequence[str] = ()
    name: str | None = None
    directed: bool = True


@dataclass(frozen=True)
class Pattern:
    """A graph pattern: distinct named nodes with their required labels, and the links between them.

    The ``required`` links must connect all nodes, and each must share a node with an earlier link. They are
    joined in order, so put the most selective first and close cycles early. A match has no ``forbidden`` link,
    and yields one row per combination of ``optional`` links, with null for an unmatched optional link.
    """

    nodes: Mapping[str, Sequence[str]]
    required: Sequence[Link]
    forbidden: Sequence[Link] = field(default=(), kw_only=True)
    optional: Sequence[Link] = field(default=(), kw_only=True)

    def __post_init__(self) -> None:
        connected_nodes = set()
        for link in self.required:
            if connected_nodes and connected_nodes.isdisjoint((link.start, link.end)):
                raise ValueError(f"{link} touches none of the links before it")
            connected_nodes |= {link.start, link.end}
        referenced_nodes = {
            name
            for link in (*self.forbidden, *self.optional)
            for name in (link.start, link.end)
        }
        if (
            not connected_nodes
            or connected_nodes != set(self.nodes)
            or not referenced_nodes <= connected_nodes
        ):
            raise ValueError(
                "The required links must join exactly the pattern's nodes, and no link may name others"
            )


def match_pattern(graph: PropertyGraph, pattern: Pattern) -> DataFrame:
    """Return one row per matching combination of relationships, with a column for each node and named link.

    A node's labels are the union over all its rows. Dangling relationships never match, and parallel ones
    multiply the rows. Joins that can fan out are tiled to mitigate skew from high-degree nodes.
    """
    nodes_df = graph.nodes()
    node_ids_by_labels = {}
    for labels in {tuple(labels) for labels in pattern.nodes.values()}:
        has_all_labels = lit(True)
        for label in labels:
            has_all_labels &= bool_or(array_contains("node_labels", label))
        node_ids_by_labels[labels] = materialize(
            nodes_df.groupBy("node_id")
            .agg(has_all_labels.alias("fits"))
            .filter("fits")
            .drop("fits")
        )

    def match_link(link: Link) -> DataFrame:
        df = _candidate_relationships(graph, link)
        for name in _endpoint_columns(link):
            df = skew_join(
                df,
                node_ids_by_labels[tuple(pattern.nodes[name])].toDF(name),
                name,
                "semi",
            )
        return materialize(df)

    matches_df = match_link(pattern.required[0])
    for link in pattern.required[1:]:
        joined_df = _join_relationships(
            matches_df,
            match_link(link),
            [name for name in _endpoint_columns(link) if name in matches_df.columns],
        )
        for left, right in combinations(
            [name for name in pattern.nodes if name in joined_df.columns], 2
        ):
            joined_df = joined_df.filter(col(left) != col(right))
        matches_df = materialize(joined_df)
    for link in pattern.forbidden:
        matches_df = _anti_join_relationships(
            matches_df, _candidate_relationships(graph, link), link
        )
    for link in pattern.optional:
        matches_df, candidates_df = materialize(matches_df), _candidate_relationships(
            graph, link
        )
        matches_df = union_all(
            [
                _join_relationships(matches_df, candidates_df, _endpoint_columns(link)),
                _anti_join_relationships(matches_df, candidates_df, link),
            ]
        )
    return matches_df.select(
        *pattern.nodes,
        *(link.name for link in (*pattern.required, *pattern.optional) if link.name),
    )


def _endpoint_columns(link: Link) -> list[str]:
    return list(dict.fromkeys((link.start, link.end)))


def _candidate_relationships(graph: PropertyGraph, link: Link) -> DataFrame:
    """Return the relationships that could match a link, with endpoint columns named after its nodes."""
    df = graph.relationships()
    if link.types:
        df = df.filter(col("rel_type").isin(list(link.types)))
    is_self_loop = link.start == link.end
    directions = (
        [("start_id", "end_id")]
        if link.directed or is_self_loop
        else [("start_id", "end_id"), ("end_id", "start_id")]
    )
    edge_id_mapping = {link.name: "edge_id"} if link.name else {}
    variants = (
        {link.start: start, link.end: end, **edge_id_mapping}
        for start, end in directions
    )
    return explode_variants(
        df.filter((col("start_id") == col("end_id")) == is_self_loop), *variants
    )


def _join_relationships(
    matches_df: DataFrame, relationships_df: DataFrame, join_columns: Sequence[str]
) -> DataFrame:
    join_key = array(*join_columns)
    right_df = relationships_df.withColumn("_key", join_key).drop(*join_columns)
    return tiled_join(matches_df.withColumn("_key", join_key), right_df, "_key").drop(
        "_key"
    )


def _anti_join_relationships(
    matches_df: DataFrame, relationships_df: DataFrame, link: Link
) -> DataFrame:
    return skew_join(
        matches_df,
        relationships_df.select(*_endpoint_columns(link)).distinct(),
        _endpoint_columns(link),
        "anti",
    )

"""Merkle tree document fingerprints over paragraphs and sections, using only DataFrame functions.

A paragraph is a line plus its trailing newlines, so concatenating the paragraphs reproduces the text and equal
roots imply equal texts. A section ends after a blank line, and after one in ``SECTION_PARAGRAPHS`` paragraphs,
selected by hash. Because these boundaries are content-defined, an edit changes only the branch that contains it.

A tree is a struct of ``root`` and ``sections``. A section has a ``digest`` and ``paragraphs``. A paragraph has
a ``digest``, its ``length`` in code points, and short fingerprints of its ``sentences``, which allow partial
matches between different paragraphs. Building and comparing trees requires no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    get,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from propgraph.llm.corpus import let
from propgraph.operators.frames import column, explode_variants
from propgraph.operators.joins import skew_join

SECTION_PARAGRAPHS = 8

# Non-root digests are SHA-256 hashes truncated to 128 bits.
_DIGEST_DIGITS = 32

# A sentence fingerprint is the sentence's hash with its length stored in these bits.
_LENGTH_MASK = (1 << 24) - 1


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text. Null is treated as empty text, which has a root and no sections."""
    paragraphs = regexp_extract_all(coalesce(text, lit("")), lit(r"[^\n]+\n*|\n+"), 0)

    def build_root(sections: Column) -> Column:
        root = _hash("root", array_join(sections["digest"], ""))
        return struct(root.alias("root"), sections.alias("sections"))

    return let(
        let(transform(paragraphs, _build_leaf), _split_into_sections), build_root
    )


def fingerprint_documents(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the id and Merkle ``tree`` of each document. Identical texts produce identical trees.

    Null text is treated as empty, and long texts are never truncated. Null and duplicate ids are passed through.
    Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(column(id_column), merkle_tree(column(text)).alias("tree"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the Dice similarity of two trees: the fraction of their characters in shared sentences, from 0 to 1.

    Equal roots short-circuit to 1. Otherwise duplicate sentences within a text count once, and order is ignored.
    """

    def distinct_fingerprints(tree: Column) -> Column:
        return array_distinct(
            flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
        )

    def total_length(sentences: Column) -> Column:
        return aggregate(
            sentences,
            lit(0.0),
            lambda acc, fingerprint: acc + fingerprint.bitwiseAND(_LENGTH_MASK),
        )

    def dice(pair: Column) -> Column:
        return (
            2
            * total_length(array_intersect(pair[0], pair[1]))
            / total_length(flatten(pair))
        )

    return when(left["root"] == right["root"], 1.0).otherwise(
        let(array(distinct_fingerprints(left), distinct_fingerprints(right)), dice)
    )


def locate_edits(
    versions: DataFrame,
    *,
    id_column: str = "doc_id",
    old: str = "old",
    new: str = "new",
) -> DataFrame:
    """Diff the two trees in each row and return its id and ``edits``: the paragraphs found on only one side.

    Each edit has a ``change`` (``removed`` or ``added``) and the paragraph's ``start`` and exclusive ``end``
    in the old or new text. Trees with equal roots are skipped, as are sections present on both sides.
    Moved text is not an edit. A null tree has no paragraphs. Each distinct pair of roots is compared once.
    """
    roots = concat_ws(
        " ", *(coalesce(column(name)["root"], lit("")) for name in (old, new))
    )
    pairs = versions.select(column(id_column), roots, column(old), column(new)).toDF(
        "id", "roots", "old", "new"
    )
    changed_pairs = pairs.filter(
        ~col("old.root").eqNullSafe(col("new.root"))
    ).dropDuplicates(["roots"])
    sides = explode_variants(
        changed_pairs,
        {"change": lit("removed"), "start": lit(0), "children": "old.sections"},
        {"change": lit("added"), "start": lit(0), "children": "new.sections"},
        keep=["roots"],
    )
    section_length = aggregate(
        "node.paragraphs.length", lit(0), lambda acc, length: acc + length
    )
    sections = _unmatched_children(sides, section_length).withColumn(
        "children", col("node.paragraphs")
    )
    paragraphs = _unmatched_children(sections, col("node.length"))
    edits = sort_array(collect_list(struct("change", "start", "end"))).alias("edits")
    with_edits = skew_join(
        pairs.select("id", "roots"),
        paragraphs.groupBy("roots").agg(edits),
        "roots",
        "left",
    )
    return with_edits.select(
        col("id").alias(id_column), coalesce("edits", array()).alias("edits")
    )


def _hash(level: str, content: Column) -> Column:
    """Hash the content prefixed with its tree level, so a paragraph cannot be mistaken for a section."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _sentence_fingerprint(sentence: Column) -> Column:
    return xxhash64(sentence).bitwiseAND(~_LENGTH_MASK) + least(
        F.length(sentence), lit(_LENGTH_MASK)
    )


def _build_leaf(paragraph: Column) -> Column:
    def build_struct(digest: Column) -> Column:
        ends_section = paragraph.endswith("\n\n") | (
            crc32(digest) % SECTION_PARAGRAPHS == 0
        )
        sentences = transform(
            regexp_extract_all(paragraph, lit(r"[^.!?。]+[.!?。]*|[.!?。]+"), 0),
            _sentence_fingerprint,
        )
        node = struct(
            digest.alias("digest"),
            F.length(paragraph).alias("length"),
            sentences.alias("sentences"),
        )
        return struct(node.alias("node"), ends_section.alias("closes"))

    return let(F.left(_hash("paragraph", paragraph), lit(_DIGEST_DIGITS)), build_struct)


def _split_into_sections(leaves: Column) -> Column:
    def build_section(first: Column, last: Column) -> Column:
        # Avoid slice here: inside a lambda it would copy all leaves for every section.
        return let(
            transform(sequence(first, last), lambda i: leaves[i]["node"]),
            _build_section_node,
        )

    def split_at(ends: Column) -> Column:
        return transform(
            ends,
            lambda last, i: build_section(coalesce(get(ends, i - 1) + 1, lit(0)), last),
        )

    boundaries = transform(
        leaves, lambda leaf, i: when(leaf["closes"] | (i == size(leaves) - 1), i)
    )
    return let(F.filter(boundaries, lambda i: i.isNotNull()), split_at)


def _build_section_node(paragraphs: Column) -> Column:
    digest = F.left(
        _hash("section", array_join(paragraphs["digest"], "")), lit(_DIGEST_DIGITS)
    )
    return struct(digest.alias("digest"), paragraphs.alias("paragraphs"))


def _unmatched_children(parents: DataFrame, length: Column) -> DataFrame:
    """Descend one level and return each ``node`` with no match on the other side, with its ``start`` and ``end``."""
    children = parents.select(
        "roots", "change", "start", posexplode("children").alias("place", "node")
    )
    end = col("start") + F.sum(length).over(
        Window.partitionBy("roots", "change", "start").orderBy("place")
    )
    # Each window partition holds at most one document pair, and both windows reuse this shuffle.
    with_offsets = (
        children.repartition("roots")
        .withColumn("end", end)
        .withColumn("start", col("end") - length)
    )
    digest_window = Window.partitionBy("roots", "node.digest")
    is_unmatched = F.min("change").over(digest_window) == F.max("change").over(
        digest_window
    )
    return with_offsets.withColumn("is_alone", is_unmatched).filter("is_alone")

"""Entity resolution: find duplicate person records using names, birth and death years, and collaborators."""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    length,
    levenshtein,
    lit,
    log1p,
    monotonically_increasing_id,
    overlay,
    sequence,
    sqrt,
    struct,
    translate,
    xxhash64,
)

from propgraph.functions.cells import normalize_name
from propgraph.functions.ids import unit_hash
from propgraph.operators.joins import hint_shuffle_join, skew_join, tiled_join
from propgraph.operators.ordering import greatest_per_key
from propgraph.workspace import materialize

_MIN_HASHES = 16
_MIN_NAME_SIMILARITY = 0.8

# Maximum contribution of each feature to the match score. Name similarity alone never reaches MIN_SCORE.
_NAME_WEIGHT = 0.5
_BIRTH_WEIGHT = 0.2
_DEATH_WEIGHT = 0.05
_COLLABORATOR_WEIGHT = 0.25
MIN_SCORE = 0.55

# Maps accented Latin letters to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def match_persons(
    records: DataFrame, links: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return likely duplicates as pairs of ``person_id`` and a smaller ``matched_id``, with their match features.

    ``records`` has any number of ``person_id``, ``name``, ``birth`` and ``death`` rows per person, and
    ``links`` has distinct rows of ``person_id`` and ``movie_id``. Records are compared if their names differ by
    at most one typo and they share a birth year or a MinHash value of their collaborators. Conflicting
    non-null birth or death years rule out a match.
    """
    name = translate(
        normalize_name(col("name")),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )
    records = materialize(
        records.withColumn("name", name).dropna(subset="name").distinct()
    )
    hashed = records.withColumn("name_hash", xxhash64("name"))
    blocked = skew_join(hashed, _name_blocks(records), "name_hash")
    blocked = materialize(
        blocked.withColumn("entry", monotonically_increasing_id()).drop("name_hash")
    )
    signatures = materialize(
        _collaborator_signatures(links, blocked.select("person_id").distinct())
    )
    pairs = _candidate_pairs(blocked, signatures)
    for side in ("one", "other"):
        joined = skew_join(
            pairs.withColumn("person_id", col(side)["person_id"]),
            signatures,
            "person_id",
            "left",
        )
        pairs = joined.withColumn(
            side, col(side).withField("signature", col("signature"))
        ).select("one", "other")
    scored = _score_pairs(pairs)
    return greatest_per_key(
        scored.filter(col("score") >= min_score), ["person_id", "matched_id"], ["score"]
    )


def _candidate_pairs(blocked: DataFrame, signatures: DataFrame) -> DataFrame:
    """Generate record pairs (``one``, ``other``) that share a blocking key, where ``other`` has the smaller id.

    Records with identical names and dates are represented by their smallest id, so the number of pairs
    grows linearly rather than quadratically for a heavily duplicated name.
    """
    records = blocked.select(
        "entry", struct("person_id", "name", "birth", "death").alias("one")
    )
    keyed = materialize(
        skew_join(_shared_blocking_keys(blocked, signatures), records, "entry").drop(
            "entry"
        )
    )
    representatives = keyed.groupBy("place", "one.name", "one.birth", "one.death").agg(
        F.min("one").alias("other")
    )
    pairs = tiled_join(keyed, representatives.select("place", "other"), "place")
    return (
        pairs.filter(col("one.person_id") > col("other.person_id"))
        .select("one", "other")
        .distinct()
    )


def _shared_blocking_keys(blocked: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each record id (``entry``) with every blocking key (``place``) that it shares with another record.

    A blocking key hashes a name block with a secondary key: a birth year or a MinHash value. Coincidental name
    matches increase with data size, but few of them also share a secondary key, so only the record id and
    blocking key are shuffled until the key is known to be shared.
    """
    secondary_keys = array_compact(
        concat(array(col("birth").cast("bigint")), coalesce("signature", array()))
    )
    blocking_keys = (
        skew_join(blocked, signatures, "person_id", "left")
        .select("entry", "blocks", explode(secondary_keys).alias("clue"))
        .withColumn("block", explode("blocks"))
        .select("entry", xxhash64("block", "clue").alias("place"))
    )
    shared_keys = materialize(
        blocking_keys.groupBy("place").count().filter(col("count") > 1).select("place")
    )
    return skew_join(blocking_keys, shared_keys, "place", "semi")


def _name_blocks(records: DataFrame) -> DataFrame:
    """Return ``name_hash`` and ``blocks``, the hashed name variants shared with another record, for names with any.

    Names share a block if they are equal after deleting at most one character from each. That covers a single
    insertion, deletion, substitution or adjacent transposition. The distinct names in a block are within one
    character of its variant, so their number is bounded regardless of the record count.
    """
    name = col("name")
    block = col("block")
    name_hash = col("name_hash")
    # Deleting past the last character yields the unmodified name.
    deletions = (
        records.groupBy(name)
        .count()
        .withColumn("place", explode(sequence(lit(1), length(name) + 1)))
    )
    variants = deletions.select(
        xxhash64(name).alias("name_hash"),
        xxhash64(overlay(name, lit(""), "place", 1)).alias("block"),
        # Records with identical names only need to be compared once, in the unmodified name's block.
        ((col("count") > 1) & (col("place") > length(name))).alias("is_repeated"),
    )
    block_window = Window.partitionBy(block)
    is_shared = (
        F.min(name_hash).over(block_window) != F.max(name_hash).over(block_window)
    ) | col("is_repeated")
    shared_variants = variants.withColumn("is_shared", is_shared).filter("is_shared")
    return shared_variants.groupBy(name_hash).agg(collect_set(block).alias("blocks"))


def _collaborator_signatures(links: DataFrame, person_ids: DataFrame) -> DataFrame:
    """For each person in ``person_ids``, compute a MinHash ``signature`` of everyone credited on their movies.

    Minima are aggregated per movie and then per person to avoid enumerating collaborators. Sharing a prolific
    collaborator is weak evidence, so the MinHash is weighted: each person's hash values are exponentially
    distributed and scaled by the square root of their movie count before the minimum is taken.
    """
    links = materialize(links)
    scale_factors = links.groupBy("person_id").agg(sqrt(count("*")).alias("slowness"))
    hashes = {
        f"wait_{seed}": -log1p(-unit_hash("person_id", seed=seed))
        for seed in range(_MIN_HASHES)
    }
    candidate_links = materialize(skew_join(links, person_ids, "person_id", "semi"))
    # A shuffle join partitions by movie while the rows are narrow, so the per-movie minima are shuffled only once.
    movies = hint_shuffle_join(candidate_links.select("movie_id").distinct())
    movie_minhashes = (
        skew_join(
            skew_join(links, scale_factors, "person_id"), movies, "movie_id", "semi"
        )
        .groupBy("movie_id")
        .agg(
            *(
                F.min(hash_value * col("slowness")).alias(name)
                for name, hash_value in hashes.items()
            )
        )
    )
    joined = skew_join(candidate_links, movie_minhashes, "movie_id")
    return joined.groupBy("person_id").agg(
        array(*(xxhash64(F.min(name)) for name in hashes)).alias("signature")
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    left, right = col("one"), col("other")

    def to_double_or_zero(feature: Column) -> Column:
        return coalesce(feature.cast("double"), lit(0.0))

    max_name_length = greatest(length(left["name"]), length(right["name"]))
    n_shared_hashes = array_size(array_intersect(left["signature"], right["signature"]))
    features = pairs.select(
        left["person_id"].alias("person_id"),
        right["person_id"].alias("matched_id"),
        (1 - levenshtein(left["name"], right["name"]) / max_name_length).alias(
            "name_similarity"
        ),
        (left["birth"] == right["birth"]).alias("same_birth"),
        (left["death"] == right["death"]).alias("same_death"),
        to_double_or_zero(n_shared_hashes / _MIN_HASHES).alias("collaborator_overlap"),
    )
    score = (
        _NAME_WEIGHT * col("name_similarity")
        + _BIRTH_WEIGHT * to_double_or_zero(col("same_birth"))
        + _DEATH_WEIGHT * to_double_or_zero(col("same_death"))
        + _COLLABORATOR_WEIGHT * sqrt("collaborator_overlap")
    )
    dates_compatible = coalesce(col("same_birth") & col("same_death"), lit(True))
    return features.filter(
        dates_compatible & (col("name_similarity") >= _MIN_NAME_SIMILARITY)
    ).withColumn("score", score)

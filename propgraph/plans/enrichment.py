"""Enrich the movie graph with additional nodes, labels, relationships and ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
)

from propgraph.functions.cells import is_missing, normalize_name, parse_int
from propgraph.functions.ids import packed_id
from propgraph.functions.lists import (
    ARRAY_DELIMITER,
    collect_known_values,
    parse_json_list,
    string_array_literal,
    translate,
)
from propgraph.operators.frames import with_columns_no_pushdown
from propgraph.operators.integrity import require_unique
from propgraph.operators.joins import skew_join
from propgraph.operators.parsing import with_valid_ids
from propgraph.operators.reshaping import number_duplicates
from propgraph.plans.catalogue import (
    CAST_TYPES,
    CREDIT_TYPES,
    KNOWN_FOR,
    MOVIE_KEY,
    MOVIE_OFFSET,
    OF_TYPE,
    PERSON_KEY,
    PERSON_OFFSET,
    parse_credits,
    get_credits,
)
from propgraph.plans.movie_graph import build_spec_graph
from propgraph.sinks.tables import write_table
from propgraph.sources.tables import Catalogue
from propgraph.workspace import materialize, resolve_output_folder

# Maps each credit relationship type to the label assigned to the credited person.
LABEL_BY_REL_TYPE = {
    "ACTED_IN": "Actor",
    "PRODUCED": "Producer",
    "DIRECTED": "Director",
    "COMPOSED": "Composer",
    "EDITED": "Editor",
    "CINEMATOGRAPHED": "Cinematographer",
    "WRITTEN": "Writer",
}


def rels_title_type(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Link each movie to the hash id of its title type, quarantining rows without a key or a type."""
    relationships = build_spec_graph(spark, data_dir, OF_TYPE, output).relationships()
    return relationships.select(
        col("start_id").alias("movie_id"), col("end_id").alias("type_id"), "type_name"
    )


def decode_role_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each cast credit's roles as JSON. A value that is not a JSON array is kept as a single role."""
    raw_roles = col("characters")
    decoded = col("decoded")
    cast_credits = parse_credits(
        Catalogue.from_parquet(spark, data_dir)["title_principals"], CAST_TYPES
    )
    status = (
        when(is_missing(raw_roles), "missing")
        .when(decoded.isNull(), "malformed")
        .otherwise("decoded")
    )
    return cast_credits.withColumn("decoded", parse_json_list(raw_roles)).select(
        "person_id",
        "movie_id",
        when(~is_missing(raw_roles), coalesce(decoded, array(raw_roles))).alias(
            "roles"
        ),
        status.alias("status"),
    )


def rels_known_for(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the distinct KNOWN_FOR person-movie pairs, flagging those with a matching credit of any category."""
    known_for = build_spec_graph(spark, data_dir, KNOWN_FOR, output).relationships()
    principals = with_valid_ids(
        Catalogue.from_parquet(spark, data_dir)["title_principals"],
        PERSON_KEY,
        MOVIE_KEY,
    )
    return (
        principals.select("person_id", "movie_id", lit(True).alias("is_credit"))
        .union(known_for.select("start_id", "end_id", lit(False)))
        .groupBy("person_id", "movie_id")
        .agg(
            bool_or("is_credit").alias("credited"),
            bool_and("is_credit").alias("only_credited"),
        )
        .filter(~col("only_credited"))
        .drop("only_credited")
    )


def stable_relationship_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each credit a deterministic id that is unique across relationship types.

    The id depends only on the type, the two endpoints and ``copy_no``, which numbers duplicate credits.
    Ids are collision-free at any data volume for keys of up to eight digits and up to 64 copies. Beyond
    those limits ids fall back to hashes, so the job fails if any id is duplicated.
    """
    numbered_credits = number_duplicates(
        get_credits(Catalogue.from_parquet(spark, data_dir))
    )
    stable_id = packed_id(
        (array_position(string_array_literal(CREDIT_TYPES), col("rel_type")), 3),
        (col("person_id") - PERSON_OFFSET, 27),
        (col("movie_id") - MOVIE_OFFSET, 27),
        (col("copy_no") - 1, 6),
    )
    credits_with_ids = materialize(numbered_credits.select(stable_id.alias("id"), "*"))
    require_unique(credits_with_ids, "id")
    return credits_with_ids.withColumn("copy_no", col("copy_no").cast("int"))


def person_label_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's labels: Person, plus one for each of their credit types."""
    catalogue = Catalogue.from_parquet(spark, data_dir)
    base_labels = with_valid_ids(catalogue["name_basics"], PERSON_KEY).select(
        "person_id", lit("Person").alias("label")
    )
    credit_labels = get_credits(catalogue).select(
        "person_id", translate(col("rel_type"), LABEL_BY_REL_TYPE)
    )
    return (
        base_labels.union(credit_labels)
        .groupBy("person_id")
        .agg(
            collect_known_values(
                col("label"), ["Person", *LABEL_BY_REL_TYPE.values()]
            ).alias("labels")
        )
        .filter(array_contains("labels", "Person"))
        .select(
            "person_id",
            array_join("labels", ARRAY_DELIMITER).alias("label_text"),
            array_join("labels", "_").alias("folder_name"),
        )
    )


def merge_duplicate_persons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate persons by normalized name and birth year, using the lowest id as the canonical id.

    Writes the credit table to ``<output>/credits`` with ``person_id`` remapped to canonical ids, and
    returns each merged duplicate with its number of reassigned credits.
    """
    catalogue = Catalogue.from_parquet(spark, data_dir)
    match_key = {
        "year": parse_int(col("birth_year")),
        "name": normalize_name(col("primary_name")),
    }
    person_keys = (
        with_columns_no_pushdown(
            with_valid_ids(catalogue["name_basics"], PERSON_KEY), match_key
        )
        .dropna(subset=list(match_key))
        .groupBy("person_id")
        .agg(F.min(struct(*match_key)).alias("signature"))
        .select("person_id", "signature.*")
    )
    canonical_ids = (
        person_keys.groupBy(*match_key)
        .agg(F.min("person_id").alias("kept_id"), count("*").alias("n_persons"))
        .filter(col("n_persons") > 1)
    )
    id_mapping = skew_join(person_keys, canonical_ids, list(match_key)).filter(
        col("person_id") != col("kept_id")
    )
    id_mapping = materialize(id_mapping.select("person_id", "kept_id"))

    principals = with_columns_no_pushdown(
        catalogue["title_principals"], {"person_id": PERSON_KEY.value()}
    )
    remapped = skew_join(principals, id_mapping, "person_id", "left").withColumns(
        {
            "merged_from": when(col("kept_id").isNotNull(), col("person_id")),
            "person_id": coalesce("kept_id", "person_id"),
        }
    )
    written = write_table(
        remapped.drop("kept_id"),
        resolve_output_folder(spark, "merged_persons", output),
        "credits",
    )
    remapped_counts = written.groupBy(col("merged_from").alias("person_id")).agg(
        count("*").alias("n_credits")
    )
    return id_mapping.join(remapped_counts, "person_id", "left").fillna(0, "n_credits")

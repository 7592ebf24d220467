"""Field definitions and graph mappings for the film catalogue, and typed views shared across jobs."""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nullif

from propgraph.functions.cells import parse_double, parse_flag, parse_int
from propgraph.functions.ids import hash_id, prefixed_id
from propgraph.functions.lists import parse_list
from propgraph.operators.frames import with_columns_no_pushdown
from propgraph.operators.ordering import greatest_per_key
from propgraph.operators.parsing import Field, with_valid_ids
from propgraph.sources.tables import Catalogue
from propgraph.specs import Lookup, NodeSpec, RelationshipSpec, TypeByCell

# Key prefix and id offset for each label. The offsets prevent collisions between movie and person ids.
MOVIE_OFFSET = 100_000_000
PERSON_OFFSET = 200_000_000
MOVIE_KEY = Field.key(
    "movie_id", "tconst", partial(prefixed_id, prefix="tt", offset=MOVIE_OFFSET)
)
PERSON_KEY = Field.key(
    "person_id", "nconst", partial(prefixed_id, prefix="nm", offset=PERSON_OFFSET)
)
GENRE_KEY = Field("genre_id", "genre", hash_id)

# Graph properties and their raw source columns.
TITLE_PROPERTIES = (
    Field.integer("released", "start_year"),
    Field.integer("endDate", "end_year"),
    Field("isAdult", "is_adult", parse_flag),
    Field("title", "primary_title"),
    Field.integer("duration", "runtime_minutes"),
)
RATING_PROPERTIES = (
    Field.decimal("averageRating", "average_rating"),
    Field.integer("numVotes", "num_votes"),
)
PERSON_PROPERTIES = (
    Field.integer("birth", "birth_year"),
    Field.integer("death", "death_year"),
    Field("name", "primary_name"),
)
GENRE_LIST_FIELD = Field("genre", "genres", parse_list)
ROLES_FIELD = Field("roles", "characters", parse_list)

# Maps each credit category to a relationship type. Unmapped categories produce no relationship.
CREDIT_TYPE = TypeByCell(
    "category",
    {
        "actor": "ACTED_IN",
        "actress": "ACTED_IN",
        "self": "ACTED_IN",
        "producer": "PRODUCED",
        "director": "DIRECTED",
        "composer": "COMPOSED",
        "editor": "EDITED",
        "cinematographer": "CINEMATOGRAPHED",
        "writer": "WRITTEN",
    },
)
CREDIT_TYPES = CREDIT_TYPE.names
CAST_TYPES = ("ACTED_IN",)
CREW_TYPES = tuple(rel_type for rel_type in CREDIT_TYPES if rel_type not in CAST_TYPES)

# The movie graph: three node tables, IN_GENRE, and one relationship table per credit type.
MOVIES = NodeSpec(
    label="Movie",
    table="title_basics",
    key=MOVIE_KEY,
    properties=TITLE_PROPERTIES,
    lookups=[Lookup("title_ratings", RATING_PROPERTIES)],
)
PERSONS = NodeSpec(
    label="Person", table="name_basics", key=PERSON_KEY, properties=PERSON_PROPERTIES
)
GENRES = NodeSpec(
    label="Genre",
    table="title_basics",
    for_each=GENRE_LIST_FIELD,
    distinct=True,
    key=GENRE_KEY,
    properties=[Field.verbatim("name", "genre")],
)
IN_GENRE = RelationshipSpec(
    rel_type="IN_GENRE",
    connects=("Movie", "Genre"),
    table="title_basics",
    for_each=GENRE_LIST_FIELD,
    start=MOVIE_KEY,
    end=GENRE_KEY,
)
CREDITS = RelationshipSpec(
    rel_type=CREDIT_TYPE,
    connects=("Person", "Movie"),
    table="title_principals",
    start=PERSON_KEY,
    end=MOVIE_KEY,
    properties_by_type={"ACTED_IN": [ROLES_FIELD]},
)
CAST = replace(CREDITS, rel_type=CREDIT_TYPE.only(CAST_TYPES))
CREW = replace(CREDITS, rel_type=CREDIT_TYPE.only(CREW_TYPES))

# Optional graph extensions. In title_type, the null marker is treated as a regular string.
_TYPE_KEY = Field("type_id", "title_type", hash_id)
_TYPE_NAME = Field(
    "type_name",
    "title_type",
    lambda cell: nullif(cell, lit("")),
    if_missing="missing_key",
)
TITLE_TYPES = NodeSpec(
    label="TitleType",
    table="title_basics",
    where="title_type <> ''",
    distinct=True,
    key=_TYPE_KEY,
    properties=[Field.verbatim("name", "title_type")],
)
OF_TYPE = RelationshipSpec(
    rel_type="OF_TYPE",
    connects=("Movie", "TitleType"),
    table="title_basics",
    start=MOVIE_KEY,
    end=_TYPE_KEY,
    properties=[_TYPE_NAME],
)
KNOWN_FOR = RelationshipSpec(
    rel_type="KNOWN_FOR",
    connects=("Person", "Movie"),
    table="name_basics",
    for_each=Field("tconst", "known_for_titles", parse_list),
    start=PERSON_KEY,
    end=MOVIE_KEY,
)


def parse_credits(
    raw_df: DataFrame, rel_types: Collection[str] = CREDIT_TYPES
) -> DataFrame:
    """Filter to the raw rows that map to a relationship, adding ``rel_type``, ``person_id`` and ``movie_id``."""
    return with_valid_ids(
        CREDIT_TYPE.only(rel_types).assign(raw_df), PERSON_KEY, MOVIE_KEY
    )


def get_credits(
    catalogue: Catalogue, rel_types: Collection[str] = CREDIT_TYPES
) -> DataFrame:
    """Return ``rel_type``, ``person_id`` and ``movie_id`` for every credit, including duplicates."""
    return parse_credits(catalogue["title_principals"], rel_types).select(
        "rel_type", "person_id", "movie_id"
    )


def get_person_movie_pairs(
    catalogue: Catalogue, rel_types: Collection[str] = CREDIT_TYPES
) -> DataFrame:
    """Return the distinct (``person_id``, ``movie_id``) pairs in the credits."""
    return get_credits(catalogue, rel_types).drop("rel_type").distinct()


def get_movie_ids(catalogue: Catalogue) -> DataFrame:
    """Return the distinct ``movie_id`` values in the title table, without validating other columns."""
    return (
        with_valid_ids(catalogue["title_basics"], MOVIE_KEY)
        .select("movie_id")
        .distinct()
    )


def get_person_ids(catalogue: Catalogue) -> DataFrame:
    """Return the distinct ``person_id`` values in the name table, without validating other columns."""
    return (
        with_valid_ids(catalogue["name_basics"], PERSON_KEY)
        .select("person_id")
        .distinct()
    )


def explode_genres() -> Column:
    """Return a generator expression that explodes ``genres`` into one ``genre`` row per element."""
    return explode(parse_list(col("genres"))).alias("genre")


def get_movie_genres(catalogue: Catalogue) -> DataFrame:
    """Return the distinct (``movie_id``, ``genre``) pairs across all rows of each movie."""
    return (
        with_valid_ids(catalogue["title_basics"], MOVIE_KEY)
        .select("movie_id", explode_genres())
        .distinct()
    )


def get_movie_years(catalogue: Catalogue) -> DataFrame:
    """Return the earliest start year per ``movie_id`` as ``year``, or null if there is none."""
    titles_df = with_valid_ids(catalogue["title_basics"], MOVIE_KEY)
    return titles_df.groupBy("movie_id").agg(
        F.min(parse_int(col("start_year"))).alias("year")
    )


def get_movie_ratings(catalogue: Catalogue) -> DataFrame:
    """Return ``rating`` and ``votes`` from the row with the most votes per ``movie_id``, ignoring rows with nulls."""
    parsed_columns = {
        "rating": parse_double(col("average_rating")),
        "votes": parse_int(col("num_votes")),
    }
    ratings_df = with_columns_no_pushdown(
        with_valid_ids(catalogue["title_ratings"], MOVIE_KEY), parsed_columns
    ).select("movie_id", *parsed_columns)
    return greatest_per_key(ratings_df.dropna(), ["movie_id"], ["votes", "rating"])

"""Word-based language identification with backoff to progressively shorter character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification"
(2016). An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is
scored by the mean log frequency of its longest known character n-grams. The language with the highest total
over all words is the prediction.

A feature's order is its n-gram length, or 0 for a word. The model retains every feature. The most frequent
ones are broadcast, and the rest are looked up with joins, which shuffle only rare words and never the full text.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    greatest,
    isnull,
    lit,
    log,
    map_from_entries,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from propgraph.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    dictionary_encode_words,
    to_object_array,
    offsets,
    parent_indices,
    slice_by_bytes,
)
from propgraph.llm.corpus import (
    content_key,
    join_by_text,
    checkpoint_step,
    text_or_empty,
)
from propgraph.operators.frames import column
from propgraph.operators.joins import broadcast_if_small, hint_shuffle_join, skew_join
from propgraph.workspace import Saved

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_MAX_WORD_LENGTH = 100
_COUNT_SCHEMA = "language string, order int, feature string, n bigint"

# The features of one order and their log frequency matrix (one row per feature, one column per language).
_FeatureTable = tuple[pa.Array, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the sorted language labels and a broadcast feature table for each order.

    If the broadcast tables omit any feature, ``stored`` holds the complete word and n-gram tables.
    """

    languages: Sequence[str]
    tables: Broadcast
    stored: tuple[Saved, Saved] | None = None

    def identify(self, text: Column) -> Column:
        """Return a struct with the predicted ``language`` of the whole text and a ``score`` from 0 to 1.

        The score is the predicted language's posterior probability times the fraction of words with at least one
        known feature, so it is 0 for an unknown script. Ties resolve to the first language. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.

        A column expression cannot perform joins, so use ``identify_languages`` if the model is not fully broadcast.
        """
        if self.stored:
            raise ValueError(
                "The model is larger than its broadcast; use identify_languages or keep_identified"
            )
        languages, tables = self.languages, self.tables

        @arrow_udf("struct<language string, score double>")
        def identify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _identify(texts[chunk], languages, tables.value)
                    for chunk in slice_by_bytes(texts)
                ]
            )

        return identify(coalesce(text, lit("")))


def train_language_model(
    examples: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    max_order: int = 4,
    max_features: int = 200_000,
) -> LanguageModel:
    """Train a model from word and n-gram counts, ignoring rows with a null text or language.

    At most ``max_features`` features per order are broadcast, with each language contributing an equal quota of
    its most frequent ones. The rest stay in scratch tables, so the limit affects performance but not results.
    Duplicate rows are counted each time, and texts are never truncated. Other columns are ignored, and empty input
    produces a model with no languages.
    """
    labelled_df = examples.select(
        text_or_empty(text).alias("text"),
        column(language).cast("string").alias("language"),
    )
    words = _sum_counts(
        labelled_df.filter(col("language").isNotNull()).mapInArrow(
            _count_words, _COUNT_SCHEMA
        )
    )
    words = checkpoint_step(words)
    ngrams = checkpoint_step(
        _sum_counts(
            words.rows.mapInArrow(partial(_count_ngrams, max_order), _COUNT_SCHEMA)
        )
    )
    languages = sorted(
        row.language
        for row in words.rows.select("language").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language!r} has more than {MAX_LANGUAGES} values; it cannot hold languages"
        )
    limit = max_features // max(1, len(languages))
    metrics = {"n": count("*"), "n_rare": count_if(~col("is_frequent"))}
    words, ngrams = (
        checkpoint_step(
            _score_features(counts.rows, languages, limit), replacing=counts, **metrics
        )
        for counts in (words, ngrams)
    )
    frequent_features = words.rows.union(ngrams.rows).filter("is_frequent").toArrow()
    tables = [
        _build_feature_table(
            frequent_features.filter(pc.field("order") == order), languages
        )
        for order in range(max_order + 1)
    ]
    broadcast = examples.sparkSession.sparkContext.broadcast(tables)
    if words.figures["n_rare"] or ngrams.figures["n_rare"]:
        return LanguageModel(languages, broadcast, (words, ngrams))
    words.discard()
    ngrams.discard()
    return LanguageModel(languages, broadcast)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, ``language`` and ``score`` of each row, as defined by ``LanguageModel.identify``.

    Works whether or not the model is fully broadcast. Null and duplicate ids are passed through. Other columns
    are ignored, and empty input returns no rows.
    """
    if model.stored:
        keyed_df = docs.select(
            column(id_column).alias("id"), content_key(text_or_empty(text))
        )
        predictions_df = skew_join(
            keyed_df,
            _predict_from_stored_features(docs, model, text).rows,
            "text_key",
            "left",
        )
    else:
        predictions_df = docs.select(
            column(id_column).alias("id"), model.identify(column(text)).alias("guess")
        )
    return predictions_df.select(
        col("id").alias(id_column), "guess.language", "guess.score"
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, *, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score`` for some language, preserving all columns.

    Null and empty texts are dropped. Each row is evaluated independently, so duplicates are all kept or all
    dropped, regardless of the names or values of other columns. A model with no languages cannot score text, so
    in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(column(text).rlike(r"\p{L}"))
    if not model.stored:
        return docs.filter(model.identify(column(text))["score"] >= min_score)
    predictions = _predict_from_stored_features(docs, model, text)
    low_score_keys_df = predictions.rows.filter(col("guess.score") < min_score).select(
        "text_key"
    )
    return join_by_text(
        docs,
        text,
        checkpoint_step(low_score_keys_df, replacing=predictions, n=count("*")),
        "anti",
    ).select("doc.*")


def _extract_words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase runs of letters, splitting very long runs to cap the n-grams per word."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), rf"\S{{{_MAX_WORD_LENGTH}}}", r"\0 "
    )
    return dictionary_encode_words(pc.split_pattern_regex(normalized, r"[^\pL\pM]+"))


def _extract_ngrams(words: np.ndarray, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return character n-grams and their source word indices. For order 2 and up, words are space-padded."""
    padded = words if order == 1 else [f" {word} " for word in words]
    ngrams = [
        word[start : start + order]
        for word in padded
        for start in range(len(word) - order + 1)
    ]
    return pa.array(ngrams, pa.string()), parent_indices(
        offsets([max(0, len(word) - order + 1) for word in padded])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["language"]):
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk in slice_by_bytes(texts):
                words = _extract_words(texts[chunk])
                languages = pa.repeat(language, len(words.distinct))
                yield from _build_count_table(
                    languages, 0, words.distinct, np.bincount(words.codes)
                ).to_batches()


def _count_ngrams(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["feature"], SLICE_BYTES // 8):
            words = batch[chunk]
            for order in range(1, max_order + 1):
                ngrams, word_indices = _extract_ngrams(
                    to_object_array(words["feature"]), order
                )
                counts = _build_count_table(
                    words["language"].take(word_indices),
                    order,
                    ngrams,
                    words["n"].take(word_indices),
                )
                totals = counts.group_by(
                    counts.column_names[:3], use_threads=False
                ).aggregate([("n", "sum")])
                yield from totals.rename_columns(counts.column_names).to_batches()


def _build_count_table(
    languages: pa.Array, order: int, features: pa.Array, counts: pa.Array | np.ndarray
) -> pa.Table:
    orders = np.full(len(features), order, np.int32)
    return pa.table(
        {"language": languages, "order": orders, "feature": features, "n": counts}
    )


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("language", "order", "feature").agg(F.sum("n").alias("n"))


def _score_features(
    counts_df: DataFrame, languages: Sequence[str], limit: int
) -> DataFrame:
    """Compute each feature's ``scores`` (log frequency per language) and whether it ``is_frequent`` in any language.

    A feature missing from a language is smoothed to one tenth of the minimum frequency for its order. At most
    ``limit`` features per language and order are marked frequent. The threshold comes from a histogram of the
    counts, which avoids sorting a whole vocabulary in one task. The histogram is small because n distinct counts
    sum to at least about n * n / 2.
    """
    group_keys = ["language", "order"]
    histogram_df = counts_df.groupBy(*group_keys, "n").agg(
        count("*").alias("n_features")
    )
    histogram_df = histogram_df.withColumn(
        "rank",
        F.sum("n_features").over(Window.partitionBy(*group_keys).orderBy(desc("n"))),
    )
    thresholds_df = histogram_df.groupBy(*group_keys).agg(
        F.min(when(col("rank") <= limit, col("n"))).alias("least"),
        F.min("n").alias("rarest"),
        F.sum(col("n") * col("n_features")).alias("total"),
    )
    thresholds_df = thresholds_df.withColumn(
        "floor",
        F.min(col("rarest") / col("total") / 10).over(Window.partitionBy("order")),
    )
    frequencies_df = counts_df.join(F.broadcast(thresholds_df), group_keys).withColumn(
        "share", col("n") / col("total")
    )
    features_df = frequencies_df.groupBy("order", "feature").agg(
        map_from_entries(collect_list(struct("language", "share"))).alias("shares"),
        F.min("floor").alias("floor"),
        (count_if(col("n") >= col("least")) > 0).alias("is_frequent"),
    )
    scores = array(
        *(log(coalesce(col("shares")[language], "floor")) for language in languages)
    )
    return features_df.select(
        "order", "feature", scores.cast("array<float>").alias("scores"), "is_frequent"
    )


def _build_feature_table(features: pa.Table, languages: Sequence[str]) -> _FeatureTable:
    matrix = (
        features["scores"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(features), len(languages))
    )
    return features["feature"].combine_chunks(), matrix


def _sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the selected matrix rows by group id."""
    sums = np.zeros((n_groups, matrix.shape[1]))
    for language_index, values in enumerate(matrix.T):
        sums[:, language_index] = np.bincount(group_ids, values[row_indices], n_groups)
    return sums


def _score_words(
    words: pa.Array, tables: Sequence[_FeatureTable]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-language scores and a mask of the words with at least one known feature."""
    scores = np.zeros((len(words), tables[0][1].shape[1]))
    is_known = np.zeros(len(words), bool)
    for order in (0, *range(len(tables) - 1, 0, -1)):
        pending = np.flatnonzero(~is_known)
        if not len(pending):
            break
        features, word_indices = (
            _extract_ngrams(to_object_array(words.take(pending)), order)
            if order
            else (words, pending)
        )
        known_features, matrix = tables[order]
        row_indices = pc.index_in(features, known_features).fill_null(-1).to_numpy()
        row_indices, word_indices = (
            row_indices[row_indices >= 0],
            word_indices[row_indices >= 0],
        )
        n_known = np.bincount(word_indices, minlength=len(pending))
        scores[pending] = (
            _sum_rows(matrix, row_indices, word_indices, len(pending))
            / np.maximum(n_known, 1)[:, None]
        )
        is_known[pending] = n_known > 0
    return scores, is_known


def _identify(
    texts: pa.Array, languages: Sequence[str], tables: Sequence[_FeatureTable]
) -> pa.StructArray:
    label_indices = np.full(len(texts), len(languages))
    confidence = np.zeros(len(texts))
    if languages:
        words = _extract_words(texts)
        scores, is_known = _score_words(words.distinct, tables)
        text_indices = parent_indices(words.bounds)
        totals = _sum_rows(scores, words.codes, text_indices, len(texts))
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        known_fraction = np.bincount(
            text_indices, is_known[words.codes], len(texts)
        ) / np.maximum(np.diff(words.bounds), 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(has_letter, totals.argmax(axis=1), label_indices)
        confidence = np.where(has_letter, posterior * known_fraction, confidence)
    labels = pa.array([*languages, UNDETERMINED], pa.string()).take(label_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(confidence)], ["language", "score"]
    )


def _predict_from_stored_features(
    docs: DataFrame, model: LanguageModel, text: str
) -> Saved:
    """Compute the prediction (``guess``) per ``text_key`` by summing the scores of broadcast, stored and OOV words."""
    languages, tables, (words, ngrams) = model.languages, model.tables, model.stored

    @arrow_udf(
        "struct<scores array<double>, n_known bigint, n_words bigint, has_letter boolean, rare array<string>>"
    )
    def score_frequent_words(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_known_words(texts[chunk], tables.value[0])
                for chunk in slice_by_bytes(texts)
            ]
        )

    def aggregate_per_language(agg_func: Callable[[Column], Column]) -> Column:
        return array(
            *(agg_func(col("scores")[i]) for i in range(len(languages)))
        ).alias("scores")

    def sum_or_zero(values: Column) -> Column:
        return coalesce(F.sum(values), lit(0.0))

    scored_df = docs.select(
        content_key(text_or_empty(text)),
        score_frequent_words(text_or_empty(text)).alias("tally"),
    )
    frequent_scores = checkpoint_step(
        scored_df.select(
            monotonically_increasing_id().alias("row"), "text_key", "tally.*"
        )
    )

    rare_words_df = hint_shuffle_join(
        frequent_scores.rows.select("row", explode("rare").alias("feature"))
    )
    oov_words = collect_list(when(isnull("scores"), col("feature"))).alias("unseen")
    grouped_by_row = skew_join(
        rare_words_df, words.rows.select("feature", "scores"), "feature", "left"
    ).groupBy("row")
    rare_scores = checkpoint_step(
        grouped_by_row.agg(
            aggregate_per_language(sum_or_zero),
            count("scores").alias("n_known"),
            oov_words,
        )
    )

    oov_df = rare_scores.rows.select("row", posexplode("unseen").alias("place", "word"))
    oov_df = oov_df.mapInArrow(
        partial(_list_backoff_ngrams, tables),
        "row bigint, place int, order int, feature string",
    )
    known_ngrams_df = broadcast_if_small(
        ngrams.rows, ngrams.figures["n"] * len(languages)
    )
    matched_df = skew_join(
        hint_shuffle_join(oov_df), known_ngrams_df, ["feature", "order"]
    )
    mean_scores_df = matched_df.groupBy("row", "place", "order").agg(
        aggregate_per_language(avg)
    )
    # Single-precision terms are summed without rounding error, so the totals do not depend on row order.
    backoff_scores_df = mean_scores_df.groupBy("row", "place").agg(
        max_by("scores", "order").cast("array<float>").alias("scores")
    )

    partial_scores_df = frequent_scores.rows.drop("rare")
    for scores_df in rare_scores.rows, backoff_scores_df.withColumn("n_known", lit(1)):
        partial_scores_df = partial_scores_df.unionByName(
            scores_df.select("row", "scores", "n_known"), allowMissingColumns=True
        )
    metadata_aggs = (
        F.max(name).alias(name) for name in ("text_key", "n_words", "has_letter")
    )
    totals_df = partial_scores_df.groupBy("row").agg(
        aggregate_per_language(sum_or_zero),
        F.sum("n_known").alias("n_known"),
        *metadata_aggs,
    )
    predictions = checkpoint_step(
        totals_df.select(
            "text_key", _predict_language(languages).alias("guess")
        ).dropDuplicates(["text_key"])
    )
    frequent_scores.discard()
    rare_scores.discard()
    return predictions


def _score_known_words(texts: pa.Array, table: _FeatureTable) -> pa.StructArray:
    """For each text, sum the scores of the words found in ``table`` and list the unmatched words."""
    words, (features, matrix) = _extract_words(texts), table
    row_indices = (
        pc.index_in(words.distinct, features).fill_null(-1).to_numpy()[words.codes]
    )
    is_known = row_indices >= 0
    totals = _sum_rows(
        matrix,
        row_indices[is_known],
        parent_indices(words.bounds)[is_known],
        len(texts),
    )
    rare_offsets = offsets(~is_known)[words.bounds]
    fields = {
        "scores": pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * matrix.shape[1], totals.ravel()
        ),
        "n_known": np.diff(words.bounds - rare_offsets),
        "n_words": np.diff(words.bounds),
        "has_letter": pc.match_substring_regex(texts, r"\pL"),
        "rare": pa.ListArray.from_arrays(
            rare_offsets, words.distinct.take(words.codes[~is_known])
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _list_backoff_ngrams(
    tables: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each word's n-grams, longest first, stopping after the first order with a match in the broadcast tables."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["word"], SLICE_BYTES // 8):
            pending = batch[chunk]
            for order in range(len(tables.value) - 1, 0, -1):
                if not len(pending):
                    break
                ngrams, word_indices = _extract_ngrams(
                    to_object_array(pending["word"]), order
                )
                key_columns = {
                    name: pending[name].take(word_indices) for name in ("row", "place")
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "order": np.full(len(word_indices), order, np.int32),
                        "feature": ngrams,
                    }
                )
                is_known = pc.is_in(ngrams, tables.value[order][0]).to_numpy(
                    zero_copy_only=False
                )
                pending = pending.filter(
                    np.bincount(word_indices[is_known], minlength=len(pending)) == 0
                )


def _predict_language(languages: Sequence[str]) -> Column:
    """Build a struct of the predicted language and its score from a text's aggregated scores."""
    max_score = array_max("scores")
    language = element_at(
        lit(list(languages)), array_position("scores", max_score).cast("int")
    )
    posterior = 1 / aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    score = posterior * col("n_known") / greatest("n_words", lit(1))
    return struct(
        when(col("has_letter"), language).otherwise(UNDETERMINED).alias("language"),
        when(col("has_letter"), score).otherwise(0.0).alias("score"),
    )

"""Tokenize documents and split them into pieces that fit a training sequence."""

from array import array
from collections.abc import Callable, Iterator
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from propgraph.llm.batches import (
    SLICE_BYTES,
    dictionary_encode_words,
    to_object_array,
    offsets,
    parent_indices,
    pack_arrays,
    release_memory,
    slice_by_bytes,
    unpack_arrays,
)
from propgraph.llm.corpus import text_or_empty
from propgraph.operators.frames import column

ID_TYPE = np.dtype("<u4")

# A full cache uses about 80 MB per task.
_WORD_CACHE_SIZE = 500_000

# A plain word is a run of Latin-1 letters (unchanged by Unicode normalisation) with optional trailing punctuation.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"

# Byte-level vocabularies represent each byte as one character; these bytes map to code points 256 and above.
_UNPRINTABLE_BYTES = {
    byte: 256 + rank for rank, byte in enumerate([*range(33), *range(127, 161), 173])
}

# Per-word and full-text encoding differ on this text if the tokenizer preserves case or whitespace, or merges words.
_PROBE_TEXT = " It's  Ärger,\tnaïve\r\nÉTÉ?! of the 1234 <|endoftext|>x é ́ İΣ 東京 straße... 'll a-b.\n"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into one row per piece: document id, ``piece``, ``start``, ``length`` and ``ids``.

    ``tokenizer_path`` points to a ``tokenizers`` file on the machine that submits the job. Each document is
    encoded without adding special tokens and terminated with ``end_id``; null or empty text yields only ``end_id``.
    Documents longer than ``capacity`` tokens are split into full pieces plus a remainder. ``start`` is the
    piece's token offset in the document, and ``ids`` holds little-endian uint32 values. Rows are not deduplicated.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(tokenizer_json.value)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], 2 * SLICE_BYTES):
                ids, doc_offsets = encoder.encode(batch["text"][chunk])
                yield _split_into_pieces(
                    batch["id"][chunk],
                    np.insert(ids, doc_offsets[1:], end_id),
                    np.diff(doc_offsets) + 1,
                    capacity,
                )
        encoder.forget()

    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text).alias("text")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start bigint, length bigint, ids binary"
    return texts.mapInArrow(tokenize, schema).withColumnRenamed("id", id_column)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = offsets(-(-doc_lengths // capacity))
    doc_idx = parent_indices(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            piece_idx.astype(np.int32),
            piece_idx * capacity,
            lengths,
            pack_arrays(token_ids, offsets(lengths)),
        ],
        ["id", "piece", "start", "length", "ids"],
    )


class _Memo(dict):
    """A memoization cache that computes missing values on first access."""

    def __init__(self, function: Callable[[str], bytes]):
        self._function = function

    def __missing__(self, key: str) -> bytes:
        self[key] = result = self._function(key)
        return result


class _Encoder:
    """A tokenizer wrapper that caches per-word encodings when the vocabulary allows it.

    If the tokenizer lowercases text and drops whitespace, a text can be encoded by concatenating the token ids of
    its words, which is about ten times faster. Other tokenizers fail the probe and fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._letters, self._others = _Memo(self._encode_letters), _Memo(
            self._encode_text
        )
        self._by_word = self._encode_words(pa.array([_PROBE_TEXT]))[
            0
        ].tobytes() == self._encode_text(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            return self._encode_words(texts)
        return _concat_token_ids(
            pa.array(map(self._encode_text, to_object_array(texts)), pa.large_binary())
        )

    def forget(self) -> None:
        """Clear the word caches and release their memory."""
        self._letters.clear()
        self._others.clear()
        release_memory()

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_letters(self, letters: str) -> bytes:
        byte_chars = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(_UNPRINTABLE_BYTES)
        )
        return array("I", [token.id for token in self._merge(byte_chars)]).tobytes()

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode per word: letters of plain words go directly to the BPE model, the rest through the full tokenizer."""
        if len(self._letters) + len(self._others) > _WORD_CACHE_SIZE:
            self.forget()
        words = dictionary_encode_words(pc.ascii_split_whitespace(texts))
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD)
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words.distinct, _PUNCTUATION)), ""
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(words.distinct, _LETTERS), words.distinct
        )
        encoded = pc.binary_join_element_wise(
            _cached_lookup(self._letters, letters),
            _cached_lookup(self._others, remainders),
            b"",
        )
        ids, word_offsets = _concat_token_ids(encoded)
        ids_per_word = pa.LargeListArray.from_arrays(word_offsets, ids).take(
            words.codes
        )
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[words.bounds],
        )


def _cached_lookup(cache: _Memo, texts: pa.Array) -> pa.Array:
    dict_array = texts.dictionary_encode()
    return pa.array(
        list(map(cache.__getitem__, to_object_array(dict_array.dictionary))),
        pa.binary(),
    ).take(dict_array.indices)


def _concat_token_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    token_counts = pc.binary_length(encoded).to_numpy() // ID_TYPE.itemsize
    return unpack_arrays(encoded, np.dtype(np.uint32)).astype(
        ID_TYPE, copy=False
    ), offsets(token_counts)

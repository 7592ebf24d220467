"""Test tokenization against the reference tokenizer, and packing against sequential best-fit-decreasing."""

import os
import random
import struct
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import accumulate
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from propgraph.llm.jobs import TOKENIZER_FILE, packing_plan
from propgraph.llm.packing import assemble_sequences, pack_best_fit
from propgraph.llm.tokens import tokenize_into_pieces
from propgraph.operators.frames import create_local_df
from tests.llm.corpora import (
    edge_case_documents,
    random_text,
    read_sample_rows,
    table,
    write_corpus,
)
from tests.support import to_multiset


def tokenizer_file(filename=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_chunks(rows, capacity, tokenizer_filename=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_filename))
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def best_fit_decreasing(lengths, capacity):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_capacities, length)
        insort(
            free_capacities,
            (free_capacities.pop(index) if index < len(free_capacities) else capacity)
            - length,
        )
    return len(free_capacities)


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        *starts, end = accumulate(lengths, initial=0)
        assert list(offsets) == starts
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(8)
    fragments = [
        *map(chr, range(0x100)),
        *" " * 40,
        "'s",
        "The",
        "́",
        "İ",
        "Σ",
        "\u2028",
        "東",
        "🎭",
        "<|endoftext|>",
        "...",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = [
        *enumerate(texts),
        (0, " ".join(f"{chr(code)}x{chr(code)}?" for code in range(0x250))),
        *edge_case_documents(),
    ]
    chunks_df = tokenize_into_pieces(
        table(spark, rows), tokenizer_file(name), capacity=16, end_id=1
    )
    assert to_multiset(chunks_df) == to_multiset(reference_chunks(rows, 16, name))


def test_packs_entire_sample_corpus_near_optimally(spark, medium_data, tmp_path):
    rows = read_sample_rows(medium_data, "documents") + edge_case_documents()
    plan = packing_plan(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert to_multiset(row[:5] for row in plan) == to_multiset(
        (*chunk[:4], crc32(chunk[4])) for chunk in reference_chunks(rows, 4096)
    )
    assert (
        count_valid_sequences(plan, 4096) <= sum(row.length for row in plan) / 4096 + 2
    )


@pytest.mark.parametrize(
    "lengths", [range(1, 101), range(1, 4), range(25, 52), [1, 51], [34], [100]]
)
def test_packing_is_within_one_percent_of_sequential_best_fit(spark, lengths):
    sampled_lengths = random.Random(1).choices(lengths, k=3000)
    packed_rows = pack_best_fit(
        create_local_df(spark, zip(sampled_lengths), "length int"), 100
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(sampled_lengths)
    assert count_valid_sequences(packed_rows, 100) <= 1.01 * best_fit_decreasing(
        sampled_lengths, 100
    )


def test_sequences_contain_each_chunk_at_its_offset(spark):
    docs_df = table(spark, [(i, random_text(i, i)) for i in range(20)])
    packed_df = pack_best_fit(
        tokenize_into_pieces(docs_df, tokenizer_file(), capacity=32, end_id=1), 32
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    chunks = packed_df.collect()
    assert sum(len(row.ids) for row in sequences.values()) == sum(
        len(chunk.ids) for chunk in chunks
    )
    for chunk in chunks:
        assert chunk.offset in sequences[chunk.sequence_id].offsets
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )


def test_null_zero_and_oversized_lengths_and_empty_input(spark, tmp_path):
    schema = "length int, key string, offset string"
    packed_df = pack_best_fit(
        create_local_df(
            spark, [(None, "a", "x"), (0, "b", "x"), (3, None, "x")], schema
        ),
        4,
    )
    assert to_multiset(packed_df) == to_multiset(
        [(None, "a", None, None), (0, "b", None, None), (3, None, 0, 0)]
    )
    with pytest.raises(ValueError, match="above 4"):
        pack_best_fit(create_local_df(spark, [(5, "a", "x")], schema), 4)
    assert packing_plan(spark, write_corpus(tmp_path)).collect() == []

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playtide.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    swap_search,
)
from playtide.llm.pieces import tokenize_into_pieces
from playtide.llm.queries import PACKING_TOKENIZER, packed_sequences, get_tokenizer_path
from playtide.session import create_literal_df
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.rows import collect_records, collect_tuples


def build_expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def get_sequence_lengths(packed):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed, "sequence_id", "offset", "length")
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return [sum(lengths) for lengths in sequences.values()]


def test_packs_all_sample_tokens_with_little_padding(
    spark, sample_dir, sample_documents
):
    packed_rows = collect_records(packed_sequences(spark, sample_dir))
    rows = [(doc_id, row["text"]) for doc_id, row in sample_documents.items()]
    assert sorted(
        collect_tuples(packed_rows, "doc_id", "piece", "start", "length", "ids_crc32")
    ) == [
        (*metadata, zlib.crc32(token_bytes))
        for *metadata, token_bytes in build_expected_pieces(
            rows, PACKING_TOKENIZER, 1024
        )
    ]
    sequence_lengths = get_sequence_lengths(packed_rows)
    assert (
        max(sequence_lengths) == 1024
        and len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 1024
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizers_library(spark, name):
    rng = random.Random(1)
    fragments = [
        "<|endoftext|>",
        "  ",
        "\r\n",
        "'s",
        "'LL",
        "12",
        "ab",
        *" \né海🌊\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=20)) for _ in range(300)]
    rows = [
        *enumerate([*texts, "sea " * 50_000, " " * 1_100_000 + "a"]),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), get_tokenizer_path(name), 2, 512
    )
    assert sorted(collect_tuples(pieces_df), key=repr) == sorted(
        build_expected_pieces(rows, name, 512), key=repr
    )


def test_assembled_sequences_preserve_all_pieces(spark, as_if_huge):
    rng = random.Random(2)
    rows = [
        *enumerate(generate_text(rng, rng.randrange(40)) for _ in range(300)),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows), get_tokenizer_path(PACKING_TOKENIZER), 2, 64
    )
    unpacked = []
    for row in collect_records(
        assemble_sequences(pack_pieces(pieces_df, 64, pool_size=50))
    ):
        assert len(row["ids"]) <= 4 * 64
        token_arrays = np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
        unpacked += zip(row["doc_ids"], map(bytes, token_arrays), strict=True)
    expected = [
        (row[0], row[-1]) for row in build_expected_pieces(rows, PACKING_TOKENIZER, 64)
    ]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)


def test_swap_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3] * 50
    initial_bins = best_fit_decreasing(lengths, 10)
    assert len(initial_bins) == 117
    assert len(swap_search(initial_bins, 10)) == math.ceil(sum(lengths) / 10)


@settings(deadline=None)
@given(st.lists(st.integers(0, 30), max_size=40))
def test_swap_search_preserves_lengths_and_reaches_local_optimum(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = swap_search(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and len(bins) <= len(initial_bins)
    assert all(
        bin_lengths and max(accumulate(bin_lengths)) <= 30 for bin_lengths in bins
    )
    for target_bin, source_bin in permutations(bins, 2):
        for num_outgoing, num_incoming in [(0, 1), (1, 1), (2, 1), (1, 2)] * (
            sum(target_bin) > sum(source_bin)
        ):
            for outgoing in combinations(target_bin, num_outgoing):
                gains = (
                    sum(incoming) - sum(outgoing)
                    for incoming in combinations(source_bin, num_incoming)
                )
                assert not any(0 < gain <= 30 - sum(target_bin) for gain in gains)


def test_handles_null_and_oversized_lengths_and_column_name_collisions(spark):
    rows = [(None, "x", "y"), (11, "x", "y"), (5, "x", "y"), (5, "x", "y")]
    packed_df = pack_pieces(
        create_literal_df(spark, rows, "length INT, offset STRING, row STRING"), 10
    )
    assert packed_df.columns == ["length", "row", "sequence_id", "offset"]
    assert sorted(get_sequence_lengths(packed_df.fillna(0))) == [10, 11]


def test_handles_empty_input(spark):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 2, 8
    )
    assert pack_pieces(pieces_df, 8).isEmpty()

import os
import random
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from afterfill.llm.packing import (
    assemble_sequences,
    find_best_combination,
    pack_pieces,
    plan_bins,
)
from afterfill.llm.tokens import TokenEncoder, tokenize_into_pieces
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    add_conflicting_columns,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 60))
def test_best_combination_matches_brute_force_subset_sum(lengths, capacity):
    combination = find_best_combination(
        dict(sorted(Counter(lengths).items(), reverse=True)), capacity
    )
    totals = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert combination <= Counter(lengths)
    assert sum(combination.elements()) == max(
        total for total in totals if total <= capacity
    )


def test_plans_large_histogram_in_few_steps_without_dropping_pieces():
    rng = random.Random(0)
    length_counts = {length: rng.randrange(10**9) // length for length in range(1, 513)}
    plan = list(plan_bins(length_counts, 512))
    packed_counts = Counter()
    for combination, n_bins in plan:
        assert sum(combination.elements()) <= 512
        packed_counts.update(
            {length: count * n_bins for length, count in combination.items()}
        )
    assert packed_counts == length_counts and len(plan) < 4 * 512
    assert (
        sum(n_bins for _, n_bins in plan)
        < 1.01 * sum(length * count for length, count in length_counts.items()) / 512
    )


def test_minimum_slack_beats_first_fit_decreasing():
    assert sum(n_bins for _, n_bins in plan_bins(Counter([5, 4, 4, 3, 2, 2]), 10)) == 2


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_ids_match_reference_tokenizer(name, by_words):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    fragments = [
        *"aBßÉÿ×'s7.,!?|  \t\n\v\xa0\x1c\x85Σİ中",
        "\u0301",
        " ",
        "word",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        None,
        *("".join(rng.choices(fragments, k=size % 40)) for size in range(2000)),
    ]
    encoder = TokenEncoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.goes_by_words == by_words
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:stop].tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        ), repr(text)


def test_packed_sequences_round_trip_every_document(spark):
    texts = [generate_text(n, n * 13 % 70) for n in range(150)]
    packed_df = pack_pieces(
        add_conflicting_columns(
            tokenize_into_pieces(make_corpus(spark, texts), get_tokenizer_path(), 64, 1)
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        piece = sequences[row.sequence_id][row.offset : row.offset + row.length]
        assert row.start == 64 * row.piece == len(
            restored[row.doc_id]
        ) and row.ids_crc32 == zlib.crc32(piece)
        restored[row.doc_id] += piece.tolist()
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert restored == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    n_tokens = sum(map(len, restored))
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= 1.02 * n_tokens / 64
    )


def test_packs_edge_case_rows_at_unique_positions(spark):
    rows = pack_pieces(
        tokenize_into_pieces(
            make_edge_case_corpus(spark), get_tokenizer_path(), 4096, 1, with_ids=False
        ),
        4096,
    ).collect()
    assert Counter(row.doc_id for row in rows if row.piece == 0) == {
        0: 1,
        1: 1,
        2: 1,
        3: 1,
        4: 2,
        None: 1,
        6: 1,
    }
    assert [row.length for row in rows if row.doc_id in (0, 1, 2)] == [1, 1, 1]
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows) > 30
    assert pack_pieces(
        tokenize_into_pieces(make_corpus(spark, []), get_tokenizer_path(), 4096, 1),
        4096,
    ).isEmpty()


def test_rejects_piece_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 9 AS length"), 8)

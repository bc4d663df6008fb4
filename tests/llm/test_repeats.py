import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterfill.llm import shared_passages
from afterfill.llm.repeats import remove_duplicate_substrings
from afterfill.llm.string_merge import decode_run, encode_run, merge_runs
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.plans import find_plan_nodes, watching_checkpoints


def brute_force_remove_repeats(
    texts: list[str], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window in the corpus."""
    contents = [text.encode() for text in texts]
    windows = [
        [content[start : start + length] for start in range(len(content) - length + 1)]
        for content in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for content, doc_windows in zip(contents, windows):
        mask = bytearray(len(content))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(content, mask) if not masked))
        )
    return results


def make_overlapping_texts(length: int) -> list[str]:
    """Build overlapping window-sized excerpts, a widely shared passage, periodic texts and matches that split UTF-8 characters."""
    rng = random.Random(length)
    source_text = generate_text(0, 3 * length)
    passage = generate_text(1, length)[: length + 9]
    excerpts = [
        source_text[start : start + length + rng.randint(-3, 40)]
        for start in rng.choices(range(length * 20), k=60)
    ]
    texts = [
        f"{generate_text(n + 10, 20)}{excerpt}{generate_text(n + 100, 20)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        f"{generate_text(n + 200, n % 70)}{passage}{generate_text(n + 600, n % 50)}"
        for n in range(300)
    ]
    exact = generate_text(2, length)[:length]
    short = generate_text(3, length)[: length - 1]
    repeated = generate_text(4, length)
    texts += [
        f"<{exact}>",
        f"({exact})",
        f"<{short}>",
        f"({short})",
        f"{repeated}|{repeated}",
    ]
    texts += [f"é{repeated[::-1]}é", f"©{repeated[::-1]}è"]
    return texts + [
        "x" * length,
        "y" * (length + 1),
        "abc" * length,
        generate_text(5, 12_000),
        generate_text(5, 12_000)[30_000:70_000],
    ]


@pytest.mark.parametrize(
    "length, max_crowd", [(400, 10_000), (400, 1), (100, 20), (16, 20)]
)
def test_substring_deduplication_matches_brute_force(spark, length, max_crowd):
    texts = make_overlapping_texts(length)
    rows = collect_by_id(
        remove_duplicate_substrings(
            make_corpus(spark, texts), length, bucket_bytes=40_000, max_crowd=max_crowd
        )
    )
    actual = [
        (list(map(tuple, rows[n].removed)), bytes(rows[n].kept))
        for n in range(len(texts))
    ]
    assert actual == brute_force_remove_repeats(texts, length)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=24).map(str.encode), max_size=12), max_size=9
    )
)
def test_loser_tree_merge_returns_sorted_strings_with_lcp_lengths(runs):
    merged = list(
        merge_runs(
            [
                decode_run(encode_run((string, string[::-1]) for string in run))
                for run in runs
            ]
        )
    )
    strings = sorted(string for run in runs for string in run)
    lcp_lengths = [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    assert merged == [
        (lcp, string, string[::-1]) for lcp, string in zip(lcp_lengths, strings)
    ]


def test_runs_are_shuffled_once(spark):
    plans = []
    with watching_checkpoints(plans.append):
        remove_duplicate_substrings(
            make_corpus(spark, [generate_text(n, 100) for n in range(20)]),
            bucket_bytes=4000,
        )
    assert (
        sum(
            "run#" in exchange
            for plan in plans
            for exchange in find_plan_nodes(plan, "Exchange")
        )
        == 1
    )


def test_handles_edge_case_rows(spark):
    rows = remove_duplicate_substrings(make_edge_case_corpus(spark)).collect()
    assert len(rows) == 8
    assert all(len(row.kept) == (0 if row.doc_id == 4 else row.n_bytes) for row in rows)
    assert [row.n_bytes for row in rows if row.doc_id == 0] == [0]
    assert remove_duplicate_substrings(make_corpus(spark, [])).isEmpty()


def test_rows_with_duplicate_or_null_ids_keep_separate_spans(spark):
    texts = [generate_text(1, 90), f"> {generate_text(1, 90)}", generate_text(2, 90)]
    for ids in ([7] * 3, [None] * 3):
        deduplicated = {
            bytes(row.kept).decode()
            for row in remove_duplicate_substrings(
                make_corpus(spark, texts, doc_id=ids)
            ).collect()
        }
        assert deduplicated == {"", "> ", texts[2]}


def brute_force_shared_word_spans(texts: list[str], length: int) -> list[list]:
    """Return each text's shared word spans by computing the document frequency of every word window."""
    words = [text.encode().split() for text in texts]
    windows = [
        [
            tuple(doc_words[start : start + length])
            for start in range(len(doc_words) - length + 1)
        ]
        for doc_words in words
    ]
    counts = Counter(window for doc_windows in windows for window in set(doc_windows))
    results = []
    for doc_windows in windows:
        mask = bytearray(len(doc_windows) + length)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            mask[start : start + length] = b"x" * length
        results.append([match.span() for match in re.finditer(b"x+", mask)])
    return results


@pytest.mark.parametrize(
    "length, max_stretches", [(51, 1000), (51, 3), (13, 1), (4, 20)]
)
def test_shared_word_spans_match_brute_force(spark, monkeypatch, length, max_stretches):
    monkeypatch.setattr(shared_passages, "MAX_CORE_STRETCHES", max_stretches)
    rng = random.Random(length)
    source_words = generate_text(6, 40 * length, "abcé").split()
    repeated = generate_text(7, length)
    excerpts = [
        source_words[start : start + length + rng.randint(-2, 9)]
        for start in rng.choices(range(length * 20), k=150)
    ]
    texts = [
        rng.choice([" ", "\r\n", " \t", "\v\f"]).join(["", *excerpt, ""])
        for excerpt in excerpts
    ]
    texts += [
        f"{repeated} | {repeated}",
        "ha " * 3 * length,
        "ho " * length,
        "ho " * 2 * length,
        *["hi " * (length - 1)] * 2,
    ]
    texts += ["a b c " * length, "c a b " * length, *make_overlapping_texts(400)]
    rows = collect_by_id(
        remove_duplicate_substrings(make_corpus(spark, texts), min_shared_words=length)
    )
    assert [
        list(map(tuple, rows[n].shared)) for n in range(len(texts))
    ] == brute_force_shared_word_spans(texts, length)


def test_shared_word_spans_for_edge_case_rows(spark):
    rows = remove_duplicate_substrings(
        make_edge_case_corpus(spark), min_shared_words=51
    ).collect()
    assert len(rows) == 8
    assert all(
        list(map(tuple, row.shared)) == ([(0, 80)] if row.doc_id == 4 else [])
        for row in rows
    )
    assert [
        row.shared
        for row in remove_duplicate_substrings(
            make_corpus(spark, [None, "a"]), min_shared_words=51
        ).collect()
    ] == [[], []]
    assert remove_duplicate_substrings(
        make_corpus(spark, []), min_shared_words=51
    ).isEmpty()

import random
import re
from collections import Counter

from afterfill.llm.corpus import DOCUMENT_COLUMNS
from afterfill.llm.quality import METRIC_COLUMNS, filter_documents, evaluate_documents
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)


def measured(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a\n",
        "\n",
        "\t",
        "\r\n",
        "\v",
        "|",
        "é ",
        "\U0001f600 ",
        "\xa0",
        "a b ",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)] + [
        "a a a",
        "a a a a",
        "so " * 100_000,
    ]
    evaluated = collect_by_id(evaluate_documents(make_corpus(spark, texts)))
    assert [
        tuple(evaluated[n][name] for name in METRIC_COLUMNS) for n in range(len(texts))
    ] == list(map(measured, texts))


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(spark):
    footer = generate_text(99, 60)
    pages = [
        f"Visitor {n}0\n{generate_text(n, 100)}\n\n  {footer.upper() if n % 2 else footer}"
        for n in range(5)
    ]
    texts = [
        *pages,
        f"{generate_text(5, 10)}\n{footer}",
        f"{generate_text(6, 10)}\n{footer}",
        *[generate_text(7, 60)] * 9,
    ]
    texts.append(f"Visitor 1\n{generate_text(8, 49)}")
    docs = make_corpus(spark, texts, source=[None] * 6 + ["other"] * 10 + [None])

    evaluated = collect_by_id(evaluate_documents(docs))
    assert [n for n, row in evaluated.items() if not row.kept] == [5, 16]
    assert all(evaluated[n].depleted and not evaluated[n].base_failed for n in (5, 16))
    assert evaluated[0].removed_lines == evaluated[1].removed_lines == [0, 3]

    filtered = collect_by_id(filter_documents(docs))
    expected = {n: f"{generate_text(n, 100)}\n" for n in range(5)} | {
        n: texts[n] for n in range(6, 16)
    }
    assert {n: row.text for n, row in filtered.items()} == expected
    assert all(row.n_chars == len(row.text) for row in filtered.values())


def test_line_frequency_threshold_is_unchanged_for_large_hosts(spark):
    footer = generate_text(9000, 60)
    at_limit = generate_text(9001, 8)
    over_limit = generate_text(9002, 8)
    bodies = [generate_text(n, 10 if n < 5 else 70) for n in range(3000)]
    suffixes = [f"\n{footer}"] * 20 + [f"\n{over_limit}"] * 4 + [f"\n{at_limit}"] * 3
    texts = [body + suffix for body, suffix in zip(bodies, suffixes)] + bodies[
        len(suffixes) :
    ]
    docs = make_corpus(spark, texts)

    evaluated = collect_by_id(evaluate_documents(docs))
    assert {
        n: row.removed_lines for n, row in evaluated.items() if row.removed_lines
    } == {n: [1] for n in range(24)}
    assert {n for n, row in evaluated.items() if not row.kept} == set(range(5))

    filtered = {n: row.text for n, row in collect_by_id(filter_documents(docs)).items()}
    assert filtered == {n: bodies[n] if n < 24 else texts[n] for n in range(5, 3000)}


def test_evaluates_every_edge_case_row(spark):
    result_counts = Counter(
        (row.doc_id, row.kept)
        for row in evaluate_documents(make_edge_case_corpus(spark)).collect()
    )
    expected_kept = {(3, True): 1, (4, True): 2, (None, True): 1, (6, True): 1}
    assert result_counts == {
        (0, False): 1,
        (1, False): 1,
        (2, False): 1,
        **expected_kept,
    }
    assert (
        Counter(
            (row.doc_id, True)
            for row in filter_documents(make_edge_case_corpus(spark)).collect()
        )
        == expected_kept
    )


def test_empty_corpus_preserves_schema(spark):
    filtered_df = filter_documents(make_corpus(spark, []))
    assert filtered_df.isEmpty() and dict(filtered_df.dtypes) == DOCUMENT_COLUMNS

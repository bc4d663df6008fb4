import re

import pytest

from afterfill.llm.licence_templates import NAME_TEMPLATES, LicenceTemplate
from afterfill.llm.licences import scan_licences
from tests.llm.corpora import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.plans import get_query_plan, find_plan_nodes, watching_checkpoints

BSD_LICENCE_PREFIX = "Redistribution and use in source and binary forms"


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [
        "x MIT\nlicense; mit-LICENSE, and then the Apache_License",
        "a license from MIT, a mit licenses, émit license, cc, not by",
        f"{BSD_LICENCE_PREFIX}, with or without modification, are permitted provided that the following conditions are met",
        f"# {BSD_LICENCE_PREFIX}\n# (changed or not) are permitted",
        f"{BSD_LICENCE_PREFIX}, with or without modification, are forbidden provided that the following conditions are met",
        f"{generate_text(1, 50_000)} Licensed under CC BY-NC 4.0.",
    ]
    return collect_by_id(scan_licences(make_corpus(spark, texts)))


def test_finds_every_occurrence_of_licence_names(scanned):
    matches_by_label = {
        match.label: (match.n_places, match.first_word, match.last_word, match.score)
        for match in scanned[0].matches
    }
    assert (scanned[0].n_words, matches_by_label) == (
        10,
        {"mit": (2, 1, 3, 1.0), "apache": (1, 8, 8, 1.0)},
    )
    assert scanned[1].matches == []


def test_reworded_notice_scores_lower_and_missing_key_phrase_does_not_match(scanned):
    [exact_match], [reworded_match] = scanned[2].matches, scanned[3].matches
    assert exact_match.label == reworded_match.label == "bsd"
    assert 0.4 < reworded_match.score < exact_match.score == 1
    assert scanned[4].matches == []


def test_scans_long_text_without_truncation(scanned):
    assert [(match.label, match.first_word) for match in scanned[5].matches] == [
        ("cc-by", 50_002),
        ("cc-by-nc", 50_002),
    ]


def test_preserves_edge_case_rows(spark):
    rows = scan_licences(make_edge_case_corpus(spark), NAME_TEMPLATES).collect()
    assert sorted(row.n_words for row in rows) == [0, 0, 0, 80, 80, 80, 80, 60_000]
    null_id_rows = scan_licences(
        make_corpus(spark, ["cc by", "cc by", "so cc by"], doc_id=[None] * 3),
        NAME_TEMPLATES,
    ).collect()
    assert sorted(
        (match.n_places, match.first_word)
        for row in null_id_rows
        for match in row.matches
    ) == [(1, 0), (1, 0), (1, 1)]
    assert scan_licences(make_corpus(spark, [])).isEmpty()


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [
        *map(chr, range(0x100)),
        *"\u0130\u2028\u212a\u3000\ud7ff\ue000\uffff\U00010000\U0010ffff",
    ]
    rows = collect_by_id(
        scan_licences(
            make_corpus(spark, [f"MIT{char}License" for char in chars]), NAME_TEMPLATES
        )
    )
    for doc_id, char in enumerate(chars):
        expected = (2, ["mit"]) if char.isascii() and not char.isalnum() else (1, [])
        assert (
            rows[doc_id].n_words,
            [match.label for match in rows[doc_id].matches],
        ) == expected, ascii(char)


def test_tokenizes_texts_only_once(spark):
    plans = []
    with watching_checkpoints(plans.append):
        plans.append(
            get_query_plan(
                scan_licences(
                    spark.range(3).selectExpr(
                        "id AS doc_id", "'MIT License ' || id AS text"
                    )
                )
            )
        )
    assert "".join(plans).count("regexp_extract_all") == 1


def test_filters_out_of_vocabulary_words_before_lookup(spark):
    filters = find_plan_nodes(
        get_query_plan(
            scan_licences(make_corpus(spark, ["see our MIT License"]), NAME_TEMPLATES)
        ),
        "Filter",
    )
    assert any(re.search(r"NOT \(word#\d+ = \)", node) for node in filters)


def test_ascii_templates_need_no_translation_table(spark):
    plans = []
    with watching_checkpoints(plans.append):
        scan_licences(
            spark.range(3).selectExpr("id AS doc_id", "'MIT License ' || id AS text")
        )
    [plan] = plans
    assert "translate(" not in plan


@pytest.mark.parametrize(
    "wording, texts",
    [
        (
            "[Kit licence]",
            ["\xc9 KIT LICENCE", "\N{KELVIN SIGN}it licence", "K\u0130T licence"],
        ),
        ("[Licence \xc9tat]", ["LICENCE \xc9TAT", "licence \xe9tat"]),
    ],
    ids=["ascii", "accented"],
)
def test_matching_is_case_insensitive_for_ascii_only(spark, wording, texts):
    rows = scan_licences(
        make_corpus(spark, texts), [LicenceTemplate("own", wording)]
    ).collect()
    assert [row.doc_id for row in rows if row.matches] == [0]


def test_matching_is_independent_of_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        [row] = scan_licences(
            make_corpus(spark, ["\xa9 MIT LICENSE"]), NAME_TEMPLATES
        ).collect()
    finally:
        locale_class.setDefault(original_locale)
    assert [match.label for match in row.matches] == ["mit"]


def test_treats_invalid_utf8_bytes_as_letters(spark):
    # Synthetic text containing invalid UTF-8 sequences.
    text = b"\xe2 MIT License \xf0\x9f \xffCC BY \xc3"
    [row] = scan_licences(
        spark.sql(f"SELECT 0 AS doc_id, string(X'{text.hex()}') AS text"),
        NAME_TEMPLATES,
    ).collect()
    assert (
        row.n_words,
        [(match.label, match.first_word) for match in row.matches],
    ) == (7, [("mit", 1)])


def test_rows_with_duplicate_ids_are_matched_independently(spark):
    texts = ["one two cc by", "cc two by", "cc by three", "cc by three", None, ""]
    rows = scan_licences(
        make_corpus(spark, texts, doc_id=[7] * 6), NAME_TEMPLATES
    ).collect()
    actual = sorted(
        (row.n_words, [(match.n_places, match.first_word) for match in row.matches])
        for row in rows
    )
    assert actual == [
        (0, []),
        (0, []),
        (3, []),
        (3, [(1, 0)]),
        (3, [(1, 0)]),
        (4, [(1, 2)]),
    ]


def test_counts_words_without_templates(spark):
    assert scan_licences(make_corpus(spark, ["MIT License"]), []).collect() == [
        (0, 2, [])
    ]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            make_corpus(spark, ["text"]), [LicenceTemplate("vague", "do as you like")]
        )

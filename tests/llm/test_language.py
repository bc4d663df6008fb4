import pytest

from afterfill.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)

# Synthetic languages; "cc" is written in two scripts.
LANGUAGE_SYLLABLES = (
    ("aa", SYLLABLES),
    ("bb", ("sch", "ung", "ei", "ö", "ka", "ro", "tz", "ach")),
    ("cc", ("ji", "vo", "ć", "sta", "nje", "zi")),
    ("cc", ("ји", "во", "ћ", "ста", "ње", "зи")),
)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_text(n, 5 + n % 40, syllables))
        for n in range(60)
        for lang, syllables in LANGUAGE_SYLLABLES
    ]
    examples += [
        (None, "unlabelled words"),
        ("digits", "123 456"),
        ("none", None),
        *examples[:1] * 300,
    ]
    langs, texts = zip(*examples)
    return fit_language_model(make_corpus(spark, texts, lang=langs), max_examples=50)


def test_fits_multiple_centroids_and_skips_languages_without_letters(model):
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, model):
    langs, texts = zip(
        *(
            (lang, generate_text(n, 30, syllables))
            for n in range(100, 120)
            for lang, syllables in LANGUAGE_SYLLABLES
        )
    )
    rows = collect_by_id(
        identify_languages(
            make_corpus(spark, [*texts, "これは別の言語です", texts[0].upper()]), model
        )
    )
    assert [(rows[n].lang_pred, rows[n].rejected) for n in range(80)] == [
        (lang, False) for lang in langs
    ]
    assert rows[80].rejected and rows[80].score < 0.2 and rows[80].lang_pred in langs
    assert rows[81].score == pytest.approx(rows[0].score, abs=1e-4)


def test_scores_long_text_without_truncation(spark, model):
    minority_text = generate_text(1, 20_000)
    majority_text = generate_text(2, 300_000, LANGUAGE_SYLLABLES[1][1])
    rows = collect_by_id(
        identify_languages(
            make_corpus(
                spark,
                [
                    f"{minority_text} {majority_text}",
                    f"{majority_text} {minority_text}",
                ],
            ),
            model,
        )
    )
    assert rows[0].lang_pred == rows[1].lang_pred == "bb" and rows[
        0
    ].score == pytest.approx(rows[1].score, abs=1e-3)


def test_handles_edge_case_rows(spark, model):
    rows = identify_languages(
        make_edge_case_corpus(spark).union(make_corpus(spark, ["12 € ?"], doc_id=[2])),
        model,
    ).collect()
    assert len(rows) == 9
    assert {tuple(row)[1:] for row in rows if row.doc_id in (0, 1, 2)} == {
        ("und", 0.0, True)
    }
    assert {row.lang_pred for row in rows if row.doc_id not in (0, 1, 2)} == {"aa"}
    assert identify_languages(make_corpus(spark, []), model).isEmpty()


def test_empty_training_set_predicts_undetermined(spark):
    rows = identify_languages(
        make_edge_case_corpus(spark), fit_language_model(make_corpus(spark, []))
    ).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("und", 0.0)}

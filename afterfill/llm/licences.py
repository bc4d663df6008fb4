"""Find licences through a positional index of their rare words, with SQL functions only.

1. One pass counts the documents that hold each licence word, which gives its inverse document frequency (IDF).
   It also outlines each file that has all the key words of a template, so the texts are not read again.
2. The index lists, for each template, the positions of its highest-IDF words and of its key phrases. The rarest word
   of its key phrases is its anchor: no match can lack it, so a file is looked up only for the anchors it holds.
3. An outline's words are joined to the postings. Hits with the same shift between file and template line up.
4. A template matches if each of its key phrases lines up whole. Each may do so at its own shift, which lets words be
   added or dropped between them.
"""

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    broadcast,
    exists,
    forall,
    lit,
    transform,
    when,
)

from afterfill.llm.corpus import documents_with_row_key, literal_table
from afterfill.llm.licence_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    WORD_PATTERN,
    LicenceTemplate,
)
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.workspace import materialize

# The postings of a template that line up are the bits of one bigint.
MAX_POSTINGS = 63

_INDEX_SCHEMA = """template int, label string, anchor string, phrase_masks array<bigint>,
    postings array<struct<word string, position int, mask bigint, weight double>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    rare_words: int = 8,
    min_score: float = 0.4,
) -> DataFrame:
    """The licences in each row of ``docs`` (doc_id, text): doc_id, n_words and a list of ``matches``.

    A match has the ``template`` (its place in ``templates``) and ``label``; ``n_places``, ``first_word`` and
    ``last_word``, which count and bound the places where the template starts (words from 0); and ``score``, the share
    of the template's indexed IDF weight that lines up, at least ``min_score``. ``rare_words`` words of a template are
    indexed besides its key phrases. Null and empty texts have no words or matches; repeated rows get equal results;
    a null id is passed on. Only the templates' vocabulary is collected and broadcast.
    """
    vocabulary = sorted(
        {word for template in templates for word, _ in template.words()}
    )
    words = f"regexp_extract_all({_lowercase_sql(vocabulary)}, r'{WORD_PATTERN}', 0)"
    files = project(documents_with_row_key(docs), "doc_id", "row_key", words=words)
    known = array_intersect("words", lit(vocabulary))
    outlined = files.withColumn("known", known).withColumn(
        "outline", _build_digest(templates, vocabulary)
    )
    digests = materialize(
        with_columns(outlined, n_words="bigint(size(words))").drop("words")
    )

    idf = _compute_idf(digests, vocabulary)
    entries = [
        _build_index_entry(number, template, idf, rare_words)
        for number, template in enumerate(templates)
    ]
    index = literal_table(docs.sparkSession, entries, _INDEX_SCHEMA)
    hits = _find_candidate_hits(
        digests, index, sorted({entry["anchor"] for entry in entries})
    )
    found = aggregate_by(
        _verify_matches(hits, index).filter(f"score >= {min_score}"),
        ["row_key"],
        matches="sort_array(collect_list(struct(template, label, n_places, first_word, last_word, score)))",
    )
    return project(
        digests.join(found, "row_key", "left"),
        "doc_id",
        "n_words",
        matches="coalesce(matches, array())",
    )


def _lowercase_sql(vocabulary: Sequence[str]) -> str:
    """SQL for the text, lowered so that only the case of A-Z is ignored in comparing its words with ``vocabulary``."""
    if all(word.isascii() for word in vocabulary):
        # lower is cheaper than translate, and the Kelvin sign is the only character beyond ASCII that it turns wholly
        # into ASCII. The collation keeps it from following the JVM's locale.
        return "lower(replace(coalesce(text, ''), '\N{KELVIN SIGN}', '\ufffd') COLLATE UNICODE) COLLATE UTF8_BINARY"
    return f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _build_digest(
    templates: Sequence[LicenceTemplate], vocabulary: Sequence[str]
) -> Column:
    """A file's words joined by spaces, or null if it lacks a key word of every template.

    Words outside the vocabulary are left blank, which keeps the outline short and the other words in their places.
    """
    key_words = [
        [word for word, phrase in template.words() if phrase is not None]
        for template in templates
    ]
    may_match = exists(
        lit(key_words).cast("array<array<string>>"),
        lambda needed: forall(needed, lambda word: array_contains("known", word)),
    )
    blanked = transform(
        "words", lambda word: when(word.isin(*vocabulary), word).otherwise("")
    )
    return when(may_match, array_join(blanked, " "))


def _compute_idf(digests: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    n_files = digests.count()
    holders = dict(
        digests.selectExpr("explode(known) AS word").groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + n_files) / (1 + holders.get(word, 0)))
        for word in vocabulary
    }


def _build_index_entry(
    number: int, template: LicenceTemplate, idf: Mapping[str, float], rare_words: int
) -> dict:
    words, phrases = zip(*template.words())
    by_rarity = sorted(range(len(words)), key=lambda position: -idf[words[position]])
    mandatory = [position for position in by_rarity if phrases[position] is not None]
    indexed = sorted({*mandatory, *by_rarity[:rare_words]})
    if not mandatory or len(indexed) > MAX_POSTINGS:
        raise ValueError(
            f"template {template.label} needs a key phrase, and at most {MAX_POSTINGS} indexed words"
        )
    masks = {position: 1 << bit for bit, position in enumerate(indexed)}
    return {
        "template": number,
        "label": template.label,
        "anchor": words[mandatory[0]],
        "phrase_masks": [
            sum(
                masks[position] for position in mandatory if phrases[position] == phrase
            )
            for phrase in sorted(set(phrases) - {None})
        ],
        "postings": [
            {
                "word": words[position],
                "position": position,
                "mask": mask,
                "weight": idf[words[position]],
            }
            for position, mask in masks.items()
        ],
    }


def _find_candidate_hits(
    digests: DataFrame, index: DataFrame, anchors: Sequence[str]
) -> DataFrame:
    """For each file, template and shift between them, the postings that line up."""
    anchored = digests.filter("outline IS NOT NULL").withColumn(
        "anchors", array_intersect("known", lit(anchors))
    )
    places = anchored.selectExpr(
        "row_key", "anchors", "posexplode(split(outline, ' ')) AS (place, word)"
    )
    words = places.filter("word <> ''")
    postings = broadcast(index.selectExpr("template", "anchor", "inline(postings)"))
    hits = with_columns(
        words.join(postings, "word").filter("array_contains(anchors, anchor)"),
        shift="place - position",
    )
    return aggregate_by(hits, ["row_key", "template", "shift"], aligned="bit_or(mask)")


def _verify_matches(hits: DataFrame, index: DataFrame) -> DataFrame:
    """The templates whose key phrases all stand in a file, with their places and score."""
    whole_phrases = "aggregate(phrase_masks, 0L, (whole, mask) -> IF(aligned & mask = mask, whole | mask, whole))"
    places = with_columns(
        hits.join(broadcast(index.select("template", "phrase_masks")), "template"),
        whole=whole_phrases,
    )
    candidates = aggregate_by(
        places.filter("whole <> 0"),
        ["row_key", "template"],
        whole="bit_or(whole)",
        aligned="bit_or(aligned)",
        n_places="count(*)",
        first_word="bigint(greatest(min(shift), 0))",
        last_word="bigint(greatest(max(shift), 0))",
    )
    weight = "aggregate({}.weight, 0D, (total, weight) -> total + weight)".format
    return with_columns(
        candidates.join(broadcast(index), "template").filter(
            "forall(phrase_masks, mask -> whole & mask = mask)"
        ),
        score=f"{weight('filter(postings, one -> aligned & one.mask <> 0)')} / {weight('postings')}",
    )

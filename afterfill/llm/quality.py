"""Quality rules with cross-document line frequency, with SQL functions only.

One pass measures each text and hashes its normalised lines. Lines that too many documents of a host share are
boilerplate; they are removed, and a document that consisted mostly of them is rejected. Only hashes are counted and
joined, so judging a corpus shuffles no text.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterfill.llm.corpus import (
    documents_with_row_key,
    sql_let,
    broadcast_if_small,
    replace_text,
)
from afterfill.operators.relational.frames import with_columns, project, aggregate_by
from afterfill.workspace import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_LINES = r"split(coalesce(text, ''), '\n')"
_HAS_WORD = r"line RLIKE r'\S'"
_NORMALISED_LINE = r"trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0'), r'\s\s+|[\t-\r]', ' '))"


@dataclass(frozen=True)
class QualityRules:
    """The limits that a document must keep.

    It fails the base rules with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them in
    repeated three-word windows. A line is boilerplate if it is in more than ``max_line_documents`` documents of a host,
    however large the host is. A document is depleted if removing its boilerplate takes more than ``max_removed_share``
    of its words or leaves fewer than ``min_words``. ``host`` is an SQL expression over the document's columns.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 3
    max_removed_share: float = 0.5
    host: str = "source"


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """A verdict for each row of ``docs`` (doc_id, text, source).

    Returns doc_id, the ``MEASURES``, base_failed, kept, depleted and removed_lines (line numbers from 0). A word is a
    run of characters other than ASCII white space. Lines are compared ignoring case, spacing and the value of numbers;
    blank lines are never removed. Equal texts count as one document, so copies and repeated rows do not turn each
    other into boilerplate. Null hosts form one host, a null text measures 0, and a null id is passed on.
    """
    return _compute_verdicts(documents_with_row_key(docs), rules).drop("row_key")


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, as a corpus without their boilerplate lines."""
    docs = documents_with_row_key(docs)
    kept = (
        _compute_verdicts(docs, rules)
        .filter("kept")
        .select("row_key", "removed_lines")
        .distinct()
    )
    removed = "transform(removed_lines, i -> bigint(i))"
    stays = f"array_except(sequence(0L, size(lines) - 1), {removed})"
    cleaned = sql_let(
        rf"array_join(transform({stays}, i -> lines[int(i)]), '\n')", lines=_LINES
    )
    return replace_text(
        docs.join(kept, "row_key"), f"IF(size(removed_lines) = 0, text, {cleaned})"
    )


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    digests = materialize(_compute_digests(docs, rules.host))
    lines = digests.selectExpr("row_key", "host", "content", "inline(lines)")
    removals = aggregate_by(
        lines.join(
            broadcast_if_small(_find_boilerplate_lines(lines, rules)),
            ["host", "line_hash"],
        ),
        ["row_key"],
        removed="sort_array(collect_set(struct(line_no, line_words)))",
    )
    measured = digests.selectExpr("doc_id", "row_key", "measures.*").join(
        removals, "row_key", "left"
    )
    dispensable = (
        f"least({rules.max_removed_share} * n_words, n_words - {rules.min_words})"
    )
    judged = with_columns(
        measured,
        base_failed=f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words",
        depleted=f"({_array_sum('removed.line_words')} > {dispensable}) IS TRUE",
    )
    return project(
        judged,
        "doc_id",
        "row_key",
        *METRIC_COLUMNS,
        "base_failed",
        kept="NOT (base_failed OR depleted)",
        depleted="depleted",
        removed_lines="coalesce(removed.line_no, array())",
    )


def _find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """The lines above the limit. Counting spreads over (line, text) first, so a common line is no hot key."""
    counts = aggregate_by(
        lines, ["host", "line_hash"], line_texts="count(DISTINCT content)"
    )
    return counts.filter(f"line_texts > {rules.max_line_documents}").select(
        "host", "line_hash"
    )


def _compute_digests(docs: DataFrame, host: str) -> DataFrame:
    measures = sql_let(
        f"""struct(
            bigint(size(words)) AS n_words,
            bigint(length(concat_ws('', words))) AS word_chars,
            bigint(regexp_count(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
            bigint(size(worded) - size(array_distinct(worded))) AS n_dup_lines,
            IF(size(words) < 4, 0L, {_count_repeated_words()}) AS n_repeat_words)""",
        words=r"regexp_extract_all(coalesce(text, ''), r'\S+', 0)",
        worded=f"filter({_LINES}, line -> {_HAS_WORD})",
    )
    line = rf"struct(i AS line_no, regexp_count(line, r'\S+') AS line_words, xxhash64({_NORMALISED_LINE}) AS line_hash)"
    return project(
        docs,
        "doc_id",
        "row_key",
        host=f"xxhash64({host})",
        content="xxhash64(text)",
        measures=measures,
        lines=f"array_compact(transform({_LINES}, (line, i) -> IF({_HAS_WORD}, {line}, NULL)))",
    )


def _count_repeated_words() -> str:
    """SQL for how many of ``words`` lie in a three-word window that occurs twice, in O(n log n).

    Sorting numbers made of a window's hash and place finds the few suspects; only those are compared as text.
    """
    tag = "shiftleft(bigint(hash(words[i], words[i + 1], words[i + 2])), 32) + i"
    shares_hash = "shiftright(tag, 32) IN (shiftright(get(tags, k - 1), 32), shiftright(get(tags, k + 1), 32))"
    window = "struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS phrase, i AS place)"
    repeats = "one.phrase IN (get(windows, k - 1).phrase, get(windows, k + 1).phrase)"
    return sql_let(
        _array_sum(
            "transform(places, (place, k) -> least(3, place - get(places, k - 1)))"
        ),
        tags=f"sort_array(transform(sequence(0, size(words) - 3), i -> {tag}))",
        suspects=f"transform(filter(tags, (tag, k) -> {shares_hash}), tag -> int(tag & {2**32 - 1}))",
        windows=f"sort_array(transform(suspects, i -> {window}))",
        places=f"sort_array(filter(windows, (one, k) -> {repeats}).place)",
    )


def _array_sum(numbers: str) -> str:
    return f"aggregate({numbers}, 0L, (total, number) -> total + number)"

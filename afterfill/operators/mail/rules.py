"""Match messages to mail rules and filter their attachments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.dates import add_weekdays, format_compact_date
from afterfill.functions.sql import case_by_key, literal, is_in
from afterfill.functions.text import ascii_lower
from afterfill.operators.reference import filter_reference_data
from afterfill.operators.relational.containment import join_on_substring
from afterfill.operators.relational.frames import filter_accepted, with_columns, project

# Recaps arrive on their trade date; reports cover the previous weekday.
RECAP_RULE = "recap_rule"
REPORT_RULE = "report_rule"
RULE_KINDS = (RECAP_RULE, REPORT_RULE)
# Reference data kinds that override how a specific sender's mail is handled.
SENDER_OVERRIDE_KINDS = (
    "mail_skip",
    "mail_undated",
    "mail_strip_digits",
    "mail_strip_date",
)
# Date formats accepted in a recap's subject or file name.
DATE_TOKENS = ("yyyyMMdd", "ddMMMyyyy", "MMddyy")


def match_messages_to_rules(
    messages: DataFrame, ref_data: DataFrame, rule_kinds: Sequence[str] = RULE_KINDS
) -> DataFrame:
    """Return messages that match at least one rule, with their ``rules`` and sender overrides (``quirks``).

    Rules ignore ASCII case. Matching runs before any message is opened, so unmatched mail is never parsed.
    """
    is_valid_entry = f"{is_in('ref_kind', SENDER_OVERRIDE_KINDS)} OR (dest IS NOT NULL AND broker IS NOT NULL)"
    rule_entries = project(
        filter_reference_data(ref_data, *rule_kinds, *SENDER_OVERRIDE_KINDS).filter(
            is_valid_entry
        ),
        "ref_id",
        "ref_kind",
        "title",
        "keywords",
        "market",
        "dest",
        "broker",
        phrase=ascii_lower("title"),
    )
    conditions = {
        RECAP_RULE: f"coalesce(hit.market, 'IN') = 'IN' OR {_contains_ignore_case('subject', 'hit.market')}",
        REPORT_RULE: f"hit.keywords IS NULL OR {_contains_ignore_case('body', 'hit.keywords')}",
    }
    matched = with_columns(
        join_on_substring(messages, "message_id", ascii_lower("subject"), rule_entries),
        rules=f"filter(hits, hit -> {case_by_key('hit.ref_kind', conditions, 'false')})",
        quirks=f"filter(hits, hit -> {is_in('hit.ref_kind', SENDER_OVERRIDE_KINDS)} AND contains(subject, hit.title))",
    )
    return matched.filter("size(rules) > 0").drop("hits", "body")


def explode_rules(matched: DataFrame) -> DataFrame:
    """Explode ``rules`` to one row each, adding ``rule_id``, ``rule_kind``, ``mail_date`` and the target ``folder``."""
    received_date = "CAST(received_at AS date)"
    exploded = with_columns(
        with_columns(matched, rule="explode(rules)"),
        rule_id="rule.ref_id",
        rule_kind="rule.ref_kind",
        mail_date=f"IF(rule.ref_kind = '{RECAP_RULE}', {received_date}, {add_weekdays(received_date, -1)})",
    )
    folder = (
        f"concat_ws('/', rule.dest, {format_compact_date('mail_date')}, rule.broker)"
    )
    return with_columns(exploded, folder=folder).drop("rules", "rule")


def filter_attachments(attachments: DataFrame) -> DataFrame:
    """Return the attachments accepted by each rule from ``match_messages_to_rules``, with a stable ``report_name``.

    PDFs and file names on the skip list are excluded. A recap's subject or file name must contain its
    ``mail_date`` unless the sender is exempt.
    """
    is_skipped = f"endswith(lower(file_name), '.pdf') OR {_has_sender_override('mail_skip', 'contains(file_name, quirk.keywords)')}"
    subject_and_name = _strip_separators("subject || file_name")
    has_date = " OR ".join(
        f"contains({subject_and_name}, date_format(mail_date, '{pattern}'))"
        for pattern in DATE_TOKENS
    )
    accepted = explode_rules(
        filter_accepted(attachments).filter(f"NOT ({is_skipped})")
    ).filter(
        f"rule_kind <> '{RECAP_RULE}' OR {_has_sender_override('mail_undated')} OR {has_date}"
    )
    file_name = f"IF({_has_sender_override('mail_strip_digits')}, regexp_replace(file_name, '[0-9]', ''), file_name)"
    name = f"{_strip_separators('subject')} || ' - ' || {_strip_separators(file_name)}"
    name_without_date = f"replace({name}, date_format(mail_date, ' ddMMMyyyy'))"
    return with_columns(
        accepted,
        report_name=f"IF({_has_sender_override('mail_strip_date')}, {name_without_date}, {name})",
    ).drop("quirks")


def _contains_ignore_case(text: str, phrase: str) -> str:
    return f"contains({ascii_lower(text)}, {ascii_lower(phrase)})"


def _has_sender_override(kind: str, condition: str = "true") -> str:
    return f"exists(quirks, quirk -> (quirk.ref_kind = {literal(kind)} AND {condition}) IS TRUE)"


def _strip_separators(text: str) -> str:
    return rf"regexp_replace({text}, r'[-/:\r\n]', '')"

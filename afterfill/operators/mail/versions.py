"""Deduplication of attachments that were sent more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.functions.sql import array_literal, case_by_key
from afterfill.operators.mail.recaps import ATTACHMENT_KEY
from afterfill.operators.mail.rules import RECAP_RULE, REPORT_RULE
from afterfill.operators.relational.frames import with_columns
from afterfill.operators.relational.lookups import look_up, top_row_per_group

# The rule kind for each intake mode. ``auto`` keeps one attachment per rule, day and recap type and never overwrites.
# On a file name collision, ``manual`` (all recaps) keeps the newest and ``report`` (all reports) keeps the oldest.
INTAKE_MODES = {"auto": RECAP_RULE, "manual": RECAP_RULE, "report": REPORT_RULE}
OUTPUT_FILE_KEY = ("intake_mode", "folder", "report_name")

_NEWEST_FIRST = "received_at DESC, message_id DESC"
# Sort order for attachments that share an output file name.
ATTACHMENT_PRIORITY_ORDER = f"IF(intake_mode = 'report', struct(received_at, message_id), NULL), {_NEWEST_FIRST}, attachment_no DESC"

_VERSIONED_NAME_PATTERN = r"(?s)^(.*)_([0-9]++)\.[^.]*+\z"


def label_recap_types(candidates_df: DataFrame, recaps_df: DataFrame) -> DataFrame:
    """Add ``recap_type`` and append it to each recap's file name, so a recall does not overwrite the market trade.

    The original file name is preserved in ``plain_name``.
    """
    df = look_up(
        candidates_df,
        recaps_df.select(*ATTACHMENT_KEY, "recap_type").distinct(),
        *ATTACHMENT_KEY,
    )
    labelled_name = (
        r"regexp_replace(report_name, r'\.csv\z', ' - ' || recap_type || '.csv')"
    )
    return with_columns(
        df,
        plain_name="report_name",
        report_name=f"coalesce({labelled_name}, report_name)",
    )


def deduplicate_attachments(
    candidates_df: DataFrame, modes: Sequence[str]
) -> DataFrame:
    """Keep one attachment per ``intake_mode``, folder and file name from the output of ``label_recap_types``."""
    modes_by_kind = {
        kind: array_literal(mode for mode in modes if INTAKE_MODES[mode] == kind)
        for kind in INTAKE_MODES.values()
    }
    df = with_columns(
        candidates_df, intake_mode=f"explode({case_by_key('rule_kind', modes_by_kind)})"
    )
    unique_key_unless_auto = (
        "IF(intake_mode = 'auto', NULL, struct(message_id, attachment_no))"
    )
    dedup_keys = [
        "intake_mode",
        "rule_id",
        "mail_date",
        "recap_type",
        unique_key_unless_auto,
    ]
    return top_row_per_group(
        top_row_per_group(df, dedup_keys, f"{_NEWEST_FIRST}, attachment_no"),
        OUTPUT_FILE_KEY,
        f"{ATTACHMENT_PRIORITY_ORDER}, rule_id",
    )


def keep_latest_versions(files_df: DataFrame) -> DataFrame:
    """Keep the highest version N of files named ``base_N.ext``, per folder and recap type. All recalls are kept."""
    base_name, version = (
        f"regexp_extract(plain_name, r'{_VERSIONED_NAME_PATTERN}', {group})"
        for group in (1, 2)
    )
    versioned_df = with_columns(
        files_df,
        _series=f"IF({version} = '' OR recap_type = 'recall', '=' || report_name, '_' || {base_name})",
        _number=f"trim(LEADING '0' FROM {version})",
    )
    series_keys = ["intake_mode", "folder", "recap_type", "_series"]
    return top_row_per_group(
        versioned_df, series_keys, "length(_number) DESC, _number DESC", keep_ties=True
    ).drop("_series", "_number")

"""Mailbox ingestion: save emailed broker recaps and reports to dated folders."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from afterfill.functions.sql import is_in
from afterfill.operators.mail.recaps import ATTACHMENT_KEY
from afterfill.operators.mail.versions import (
    INTAKE_MODES,
    OUTPUT_FILE_KEY,
    ATTACHMENT_PRIORITY_ORDER,
    deduplicate_attachments,
    keep_latest_versions,
)
from afterfill.operators.relational.asof import collect_distinct_dates
from afterfill.operators.relational.frames import with_columns, project, union_by_name
from afterfill.operators.relational.lookups import (
    semi_join,
    top_row_per_group,
    anti_join,
)
from afterfill.plans.mail import MailPlan
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sinks.files import write_binary_files
from afterfill.sinks.formats import sanitize_path
from afterfill.sinks.logs import run_log
from afterfill.sinks.tables import Table
from afterfill.sources.inputs import Inputs
from afterfill.workspace import materialize

# Reports emailed from Saturday to Monday are all saved in Friday's folder.
_SHARED_FOLDER_WINDOW = timedelta(2)


def take_in_mail(
    inputs: Inputs,
    output: str,
    scope: Scope = FULL_SCOPE,
    modes: Sequence[str] = ("auto",),
) -> DataFrame:
    """Save attachments received in ``scope`` under ``<output>/mail``, and return the current files in their folders.

    The ``landed_files`` table indexes the current files with their ``path``. New files are deduplicated against those
    of earlier runs by the same priority order used within a run, except that auto mode never overwrites. A version
    superseded within a run is never written. A superseded version from an earlier run is dropped from the table and
    logged for removal rather than deleted, since it may already be in use.
    """
    scope.forbid(
        "funds", "brokers", because="mail is matched to rules by its subject alone"
    )
    plan = MailPlan(
        inputs, scope, sorted({INTAKE_MODES[mode] for mode in modes})
    ).sharing("attachments")
    index_table = Table(inputs.spark, f"{output}/tables/landed_files", "mail_date")
    partition_dates = []
    new_files = project(
        deduplicate_attachments(plan.labelled_candidates, modes),
        *OUTPUT_FILE_KEY,
        *ATTACHMENT_KEY,
        *("sha256", "mail_date", "received_at", "recap_type", "plain_name"),
        path=sanitize_path(f"concat_ws('/', {', '.join(OUTPUT_FILE_KEY)})"),
        is_new="true",
    )
    log_dfs = {"rejected_attachments": plan.rejects}
    if index_table.exists:
        mail_dates = collect_distinct_dates(plan.candidates, "mail_date")
        partition_dates = [
            stored_date
            for stored_date in index_table.dates
            if any(
                abs(stored_date - day) <= _SHARED_FOLDER_WINDOW for day in mail_dates
            )
        ]
        existing_files = index_table.read(partition_dates)
        priority_order = (
            f"intake_mode = 'auto' AND is_new, {ATTACHMENT_PRIORITY_ORDER}, NOT is_new"
        )
        deduplicated = top_row_per_group(
            union_by_name([new_files, with_columns(existing_files, is_new="false")]),
            OUTPUT_FILE_KEY,
            priority_order,
        )
        current_files = materialize(keep_latest_versions(deduplicated))
        log_dfs["superseded_files"] = anti_join(
            existing_files, current_files, OUTPUT_FILE_KEY
        )
    else:
        current_files = materialize(keep_latest_versions(new_files))

    with run_log(output, "mail", **log_dfs):
        write_binary_files(
            plan.with_content(current_files.filter("is_new")),
            f"{output}/mail",
            keep_existing="intake_mode = 'auto'",
        )
        index_table.replace_dates(current_files.drop("is_new"), partition_dates)
    files_for_modes = current_files.filter(is_in("intake_mode", modes)).drop("is_new")
    return (
        semi_join(files_for_modes, plan.candidates, ["folder"]).select(
            *files_for_modes.columns
        )
        if partition_dates
        else files_for_modes
    )

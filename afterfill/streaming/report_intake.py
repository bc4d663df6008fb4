"""Streaming job that ingests recap attachments from incoming mail."""

from pyspark.sql import DataFrame

from afterfill.operators.mail.recaps import ATTACHMENT_KEY
from afterfill.operators.mail.rules import RECAP_RULE
from afterfill.operators.relational.asof import collect_distinct_dates
from afterfill.operators.relational.frames import project
from afterfill.operators.relational.lookups import top_row_per_group, anti_join
from afterfill.plans.mail import MailPlan
from afterfill.sinks.files import write_binary_files
from afterfill.sinks.formats import sanitize_path
from afterfill.sinks.logs import run_log
from afterfill.sinks.tables import Table
from afterfill.streaming.base import StreamJob
from afterfill.workspace import materialize

_REPORT_KEY = ("folder", "report_name")


class ReportIntakeJob(StreamJob):
    """Writes the first recap received for each folder and name to ``<output>/recaps`` and never overwrites it."""

    source = "mail_messages"

    @property
    def result(self) -> Table:
        return self._table("landed_recaps", "mail_date")

    def update(self, batch_df: DataFrame) -> None:
        plan = MailPlan(
            self.inputs.replacing(mail_messages=batch_df), rule_kinds=[RECAP_RULE]
        ).sharing("attachments")
        manifest = self.result
        earliest_df = top_row_per_group(
            plan.candidates, _REPORT_KEY, "received_at, message_id, attachment_no"
        )
        if manifest.exists:
            earliest_df = anti_join(
                earliest_df,
                manifest.read(collect_distinct_dates(plan.candidates, "mail_date")),
                _REPORT_KEY,
            )
        with run_log(self.output, "report_intake", rejected_attachments=plan.rejects):
            path = sanitize_path("folder || '/' || report_name")
            new_df = materialize(
                project(
                    earliest_df,
                    *_REPORT_KEY,
                    "mail_date",
                    *ATTACHMENT_KEY,
                    "sha256",
                    path=path,
                )
            )
            # Write the files before the manifest. A retried batch selects the same recaps and skips existing files.
            write_binary_files(
                plan.with_content(new_df), f"{self.output}/recaps", keep_existing="true"
            )
            manifest.append(new_df)

"""Queries over the operations mailbox."""

from pyspark.sql import DataFrame, SparkSession

from afterfill.jobs.mail import take_in_mail
from afterfill.operators.mail import recaps, rules, versions
from afterfill.operators.mail.recaps import ATTACHMENT_KEY
from afterfill.operators.relational.frames import filter_accepted, rejected, spread
from afterfill.plans.mail import MailPlan
from afterfill.sources import mail
from afterfill.sources.inputs import Inputs
from afterfill.streaming.report_intake import ReportIntakeJob
from afterfill.workspace import new_scratch_folder

_OUTPUT_FILE_COLUMNS = (*versions.OUTPUT_FILE_KEY, *ATTACHMENT_KEY, "sha256")


def _extract_all_attachments(spark: SparkSession, folder: str) -> DataFrame:
    messages_df = (
        Inputs(spark, folder).table("mail_messages").select("message_id", "raw_message")
    )
    return mail.extract_attachments(spread(messages_df, "message_id"))


def extract_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Extract report attachments from all stored messages. See ``rejected_attachments`` for invalid ones."""
    columns = "file_name content_type byte_count sha256 sent_utc"
    return filter_accepted(_extract_all_attachments(spark, folder)).select(
        *ATTACHMENT_KEY, *columns.split()
    )


def rejected_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Return attachments that have no file name or cannot be decoded."""
    return rejected(_extract_all_attachments(spark, folder)).select(
        *ATTACHMENT_KEY, "file_name", "content_type", "reject_reason"
    )


def match_mail_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per message and matching rule, with the rule's target folder."""
    matches_df = rules.explode_rules(MailPlan(Inputs(spark, folder)).expected)
    return matches_df.select(
        "message_id", "rule_id", "rule_kind", "mail_date", "folder"
    )


def filter_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attachments that each rule accepts, with their normalised report names."""
    columns = "message_id rule_id attachment_no rule_kind mail_date folder report_name"
    return MailPlan(Inputs(spark, folder)).candidates.select(*columns.split())


def classify_recaps(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each pre-allocation recap line as a recall or a market trade."""
    return recaps.classify_recaps(
        filter_accepted(_extract_all_attachments(spark, folder))
    )


def latest_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that each intake mode would write, as a dry run."""
    plan = MailPlan(Inputs(spark, folder)).sharing("attachments")
    deduplicated_df = versions.deduplicate_attachments(
        plan.labelled_candidates, tuple(versions.INTAKE_MODES)
    )
    return versions.keep_latest_versions(deduplicated_df).select(
        *_OUTPUT_FILE_COLUMNS, "received_at"
    )


def mailbox_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the mailbox in all three intake modes and return the files written."""
    output_files_df = take_in_mail(
        Inputs(spark, folder),
        new_scratch_folder(spark, "mail"),
        modes=tuple(versions.INTAKE_MODES),
    )
    return output_files_df.select(*_OUTPUT_FILE_COLUMNS)


def stream_report_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available messages from the mailbox and return the ingested recaps."""
    return (
        ReportIntakeJob(
            Inputs(spark, folder), new_scratch_folder(spark, "report_intake")
        )
        .catch_up()
        .drop("path")
    )

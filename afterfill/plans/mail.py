"""Select the attachments to ingest from stored email messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterfill.operators.mail.recaps import ATTACHMENT_KEY, classify_recaps
from afterfill.operators.mail.rules import (
    RULE_KINDS,
    match_messages_to_rules,
    filter_attachments,
)
from afterfill.operators.mail.versions import label_recap_types
from afterfill.operators.relational.frames import rejected, spread
from afterfill.plans.base import Plan, step
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sources.inputs import Inputs
from afterfill.sources.mail import extract_attachments


class MailPlan(Plan):
    """Attachment extraction for messages received on the dates in ``scope`` that match a rule of ``rule_kinds``."""

    def __init__(
        self,
        inputs: Inputs,
        scope: Scope = FULL_SCOPE,
        rule_kinds: Sequence[str] = RULE_KINDS,
    ):
        super().__init__(inputs, scope)
        self.rule_kinds = rule_kinds

    @step
    def expected(self) -> DataFrame:
        messages = self.scope.restrict(
            self.inputs.table("mail_messages"), day="CAST(received_at AS date)"
        )
        return match_messages_to_rules(messages, self.ref_data, self.rule_kinds)

    @step
    def attachments(self) -> DataFrame:
        return extract_attachments(spread(self.expected, "message_id"))

    @step
    def candidates(self) -> DataFrame:
        """Accepted attachments per rule. Binary content is dropped so that selecting among them shuffles only metadata."""
        return filter_attachments(self.attachments).select(
            *ATTACHMENT_KEY,
            "rule_id",
            "rule_kind",
            "mail_date",
            "folder",
            "report_name",
            "received_at",
            "sha256"
        )

    @step
    def labelled_candidates(self) -> DataFrame:
        return label_recap_types(self.candidates, classify_recaps(self.attachments))

    @step
    def rejects(self) -> DataFrame:
        return rejected(self.attachments).select(
            *ATTACHMENT_KEY, "file_name", "content_type", "reject_reason"
        )

    def with_content(self, selected: DataFrame) -> DataFrame:
        return selected.join(
            self.attachments.select(*ATTACHMENT_KEY, "content"), list(ATTACHMENT_KEY)
        )

"""Extract attachments from stored MIME messages."""

import email
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from email.errors import HeaderParseError
from email.header import decode_header, make_header
from email.message import Message
from email.utils import parsedate_to_datetime

from pyspark.sql import DataFrame

from afterfill.operators.relational.frames import with_columns
from afterfill.sources.unpack import explode_binary

# A MIME part is a candidate report if its Content-Type header contains one of these substrings.
REPORT_CONTENT_TYPES = ("xls", "csv", "application")

_ATTACHMENT_SCHEMA = """
    attachment_no int, file_name string, content_type string, content binary, sent_utc timestamp_ntz,
    reject_reason string"""


def _parse_sent_utc(message: Message) -> datetime | None:
    try:
        sent_at = parsedate_to_datetime(str(message["Date"]))
        return (
            sent_at.astimezone(UTC).replace(tzinfo=None) if sent_at.tzinfo else sent_at
        )
    except (ValueError, OverflowError):
        return None


def _parse_headers(part: Message) -> Message:
    """Return the MIME part's headers, unfolded and with raw bytes decoded as UTF-8."""
    headers = Message()
    for name, value in part.raw_items():
        headers[name] = re.sub(
            r"\r?\n",
            "",
            value.encode("ascii", "surrogateescape").decode(errors="replace"),
        )
    return headers


def _decode_file_name(headers: Message) -> str | None:
    file_name = headers.get_filename()
    try:
        return str(make_header(decode_header(file_name))) if file_name else None
    except (HeaderParseError, LookupError, UnicodeError):
        return file_name


def _parse_message(raw: bytes) -> Iterator[dict]:
    message = email.message_from_bytes(raw)
    if message.get_content_maintype() != "multipart" or not message.is_multipart():
        return
    for part_no, part in enumerate(message.get_payload(), 1):
        headers = _parse_headers(part)
        if not any(
            content_type in headers.get("Content-Type", "")
            for content_type in REPORT_CONTENT_TYPES
        ):
            continue
        file_name = _decode_file_name(headers)
        content = part.get_payload(decode=True)
        decode_error = (
            "undecodable content" if content is None or part.defects else None
        )
        yield {
            "attachment_no": part_no,
            "file_name": file_name,
            "content_type": headers["Content-Type"].partition(";")[0].strip(),
            "content": content,
            "sent_utc": _parse_sent_utc(message),
            "reject_reason": decode_error if file_name else "no file name",
        }


def extract_attachments(messages: DataFrame) -> DataFrame:
    """Explode ``raw_message`` into one row per top-level report attachment, with its decoded ``content``.

    Attachments that have no file name or cannot be decoded are flagged with a ``reject_reason``.
    """
    attachments = explode_binary(
        messages, "raw_message", _parse_message, _ATTACHMENT_SCHEMA
    )
    return with_columns(
        attachments,
        byte_count="CAST(length(content) AS bigint)",
        sha256="sha2(content, 256)",
    )

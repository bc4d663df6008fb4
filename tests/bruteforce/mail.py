"""Brute-force reference implementation of mailbox intake: parse MIME manually and test every rule on every message."""

import base64
import hashlib
import re
from datetime import UTC, datetime
from functools import cached_property

from tests.bruteforce.basics import Tables, cash, group_rows, parse_float, add_weekdays
from tests.bruteforce.reports import split_header_and_data, parse_delimited_records


def contains_ignore_case(text, phrase):
    return (
        None not in (text, phrase) and phrase.encode().lower() in text.encode().lower()
    )


def remove_separators(text):
    return re.sub("[-/:\r\n]", "", text)


def split_headers_and_body(part):
    header_block, body = re.split(r"\r?\n\r?\n", part.lstrip(), maxsplit=1)
    return (
        dict(
            line.split(": ", 1)
            for line in re.sub(r"\r?\n(?=[ \t])", "", header_block).splitlines()
        ),
        body,
    )


def parse_sent_time_utc(headers):
    try:
        sent_at = datetime.strptime(headers.get("Date", ""), "%a, %d %b %Y %H:%M:%S %z")
    except ValueError:
        return None
    return sent_at.astimezone(UTC).replace(tzinfo=None)


class Mail(Tables):
    @cached_property
    def extract_attachments(self):
        rows = []
        for message in self.table("mail_messages"):
            headers, body = split_headers_and_body(message.raw_message.decode())
            boundary_match = re.search('boundary="(.*?)"', headers["Content-Type"])
            for part_no, part in enumerate(
                body.split(f"--{boundary_match[1]}")[1:-1] if boundary_match else [], 1
            ):
                part_headers, encoded_body = split_headers_and_body(part)
                name_match = re.search(
                    'filename="(.+?)"', part_headers.get("Content-Disposition", "")
                )
                if name_match and re.search(
                    "xls|csv|application", part_headers["Content-Type"]
                ):
                    content = base64.b64decode(encoded_body)
                    row = message.but(
                        attachment_no=part_no,
                        file_name=name_match[1],
                        content=content,
                        byte_count=len(content),
                    )
                    row.update(
                        content_type=part_headers["Content-Type"].split(";")[0],
                        sent_utc=parse_sent_time_utc(headers),
                    )
                    rows.append(row.but(sha256=hashlib.sha256(content).hexdigest()))
        return rows

    @cached_property
    def match_mail_rules(self):
        rows = []
        for rule in self.reference("recap_rule") + self.reference("report_rule"):
            for message in self.table("mail_messages"):
                mail_date = message.received_at.date()
                if rule.ref_kind == "recap_rule":
                    rule_applies = rule.market in (None, "IN") or contains_ignore_case(
                        message.subject, rule.market
                    )
                else:
                    rule_applies = rule.keywords is None or contains_ignore_case(
                        message.body, rule.keywords
                    )
                    mail_date = add_weekdays(mail_date, -1)
                if (
                    rule_applies
                    and contains_ignore_case(message.subject, rule.title)
                    and None not in (rule.dest, rule.broker)
                ):
                    folder = f"{rule.dest}/{mail_date:%Y%m%d}/{rule.broker}"
                    rows.append(
                        message.but(
                            rule_id=rule.ref_id,
                            rule_kind=rule.ref_kind,
                            mail_date=mail_date,
                            folder=folder,
                        )
                    )
        return rows

    @cached_property
    def filter_attachments(self):
        mail_overrides = [
            row
            for row in self.table("ref_data")
            if row.ref_kind.startswith("mail_") and row.title is not None
        ]
        attachments_by_message = group_rows(self.extract_attachments, "message_id")
        rows = []
        for match in self.match_mail_rules:
            overrides_by_kind = group_rows(
                [
                    override
                    for override in mail_overrides
                    if override.title in match.subject
                ],
                "ref_kind",
            )
            skip_keywords = [
                override.keywords
                for override in overrides_by_kind["mail_skip",]
                if override.keywords is not None
            ]
            date_strings = [
                match.mail_date.strftime(pattern)
                for pattern in ("%Y%m%d", "%d%b%Y", "%m%d%y")
            ]
            for file in attachments_by_message[match.key("message_id")]:
                if file.file_name.lower().endswith(".pdf") or any(
                    keyword in file.file_name for keyword in skip_keywords
                ):
                    continue
                has_mail_date = any(
                    date_string
                    in remove_separators(match.subject)
                    + remove_separators(file.file_name)
                    for date_string in date_strings
                )
                if (
                    has_mail_date
                    or overrides_by_kind["mail_undated",]
                    or match.rule_kind == "report_rule"
                ):
                    name = (
                        re.sub("[0-9]", "", file.file_name)
                        if overrides_by_kind["mail_strip_digits",]
                        else file.file_name
                    )
                    name = f"{remove_separators(match.subject)} - {remove_separators(name)}"
                    name = (
                        name.replace(f" {date_strings[1]}", "")
                        if overrides_by_kind["mail_strip_date",]
                        else name
                    )
                    rows.append(match.but(**file, report_name=name))
        return rows

    @cached_property
    def classify_recaps(self):
        rows = []
        for file in self.extract_attachments:
            if "Preallocation" in file.file_name and file.file_name.endswith(".csv"):
                header, records = split_header_and_data(
                    parse_delimited_records(file.content)
                )
                lines = {
                    line_no: dict(zip(header, cells))
                    for line_no, cells in records.items()
                    if any(cells)
                }
                for line_no, line in lines.items():
                    is_recall = (
                        parse_float(lines[min(lines)].get("Commission Charge")) or 0
                    ) < 0
                    row = file.but(
                        line_no=line_no,
                        recap_type="recall" if is_recall else "market trade",
                    )
                    row.update(
                        fund=line.get("SLE") or "FND_DEFAULT",
                        ticker=line.get("Ticker"),
                        side=line.get("Side"),
                    )
                    rows.append(
                        row.but(
                            quantity=cash(line.get("Quantity")),
                            commission=cash(line.get("Commission Charge")),
                        )
                    )
        return rows

    @cached_property
    def mailbox_intake(self):
        label_lookup = {
            row.key("message_id attachment_no"): row.recap_type
            for row in self.classify_recaps
        }
        labeled_rows = []
        for row in self.filter_attachments:
            label = label_lookup.get(row.key("message_id attachment_no"))
            name = f"{row.report_name[:-4]} - {label}.csv" if label else row.report_name
            labeled_rows.append(
                row.but(label=label, plain_name=row.report_name, report_name=name)
            )
        sorted_rows = sorted(
            labeled_rows,
            key=lambda row: (row.received_at, row.message_id, -row.attachment_no),
        )
        recaps = [row for row in sorted_rows if row.rule_kind == "recap_rule"]
        latest_recaps = {
            row.key("rule_id mail_date label"): row for row in recaps
        }.values()
        # Write order for each intake mode; later files overwrite earlier ones at the same path.
        files_by_mode = {
            "auto": sorted(
                latest_recaps,
                key=lambda row: row.key("received_at message_id attachment_no"),
            ),
            "manual": sorted(
                recaps, key=lambda row: row.key("received_at message_id attachment_no")
            ),
            "report": [
                row for row in reversed(sorted_rows) if row.rule_kind == "report_rule"
            ],
        }
        rows = []
        for mode, files in files_by_mode.items():
            written_files = []
            for file in {
                file.key("folder report_name"): file for file in files
            }.values():
                version_match = file.label != "recall" and re.fullmatch(
                    r"(.*)_([0-9]+)\.[^.]*", file.plain_name
                )
                series, version = (
                    ((version_match[1],), int(version_match[2]))
                    if version_match
                    else (file.report_name, 0)
                )
                written_files.append(
                    file.but(intake_mode=mode, series=series, version=version)
                )
            for versions in group_rows(written_files, "folder label series").values():
                rows += [
                    file
                    for file in versions
                    if file.version == max(other.version for other in versions)
                ]
        return rows

    @property
    def latest_attachments(self):
        return self.mailbox_intake

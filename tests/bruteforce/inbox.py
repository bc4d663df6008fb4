"""Brute-force reference implementation of broker inbox ingestion, processing each file individually."""

from functools import cached_property

from tests.bruteforce.basics import group_rows
from tests.bruteforce.reports import Archive, sheets, parse_delimited_records


def matches_rule(rule, broker, file_name):
    includes, excludes = (
        [substring for substring in rule[key] or () if substring is not None]
        for key in ("includes", "excludes")
    )
    return (
        rule.broker == broker
        and all(map(file_name.__contains__, includes))
        and not any(map(file_name.__contains__, excludes))
    )


def parse_file_records(file):
    if file.file_bytes.startswith((b"PK", b"<")):
        return next((grid for _, grid in sheets(file.but(file_name=".xls"))), {})
    is_malformed = (
        file.file_bytes.count(b'"') % 2
        or file.file_bytes.decode(errors="ignore").encode() != file.file_bytes
    )
    return {} if is_malformed else parse_delimited_records(file.file_bytes)


class Inbox(Archive):
    @cached_property
    def ingest_broker_reports(self):
        rules = sorted(self.table("inbox_rules"), key=lambda rule: rule.rule_id)
        matched_files = []
        cells = []
        for file in self.listing("broker_inbox"):
            matched_files += [
                file.but(**rule)
                for rule in rules
                if matches_rule(rule, file.broker, file.file_name)
            ][:1]
        for versions in group_rows(
            matched_files, "fund report_date broker kind"
        ).values():
            file = max(
                versions, key=lambda file: file.key("modified_at file_size file_path")
            )
            records = parse_file_records(file)
            if len(records.get(file.header_line, ())) == len(file.fields):
                cells += [
                    file.but(
                        line_no=line_no, col_no=col_no, field_name=field, cell=cell
                    )
                    for line_no, record in records.items()
                    for col_no, (field, cell) in enumerate(zip(file.fields, record), 1)
                    if line_no >= file.data_line and field and cell is not None
                ]
        return cells

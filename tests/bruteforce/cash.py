"""Row-by-row reference implementation of the cash reconciliation."""

from datetime import timedelta
from decimal import Decimal
from functools import cached_property
from re import search

from tests.bruteforce.basics import (
    Record,
    cash,
    group_by_columns,
    index_first_by_key,
    group_rows,
    total,
    add_weekdays,
)
from tests.bruteforce.reports import Archive, parse_date_field, sheets
from tests.bruteforce.securities import EMPTY_RECORD, Securities


def reconcile_amounts(book, broker, key_cols):
    book, broker = group_rows(book, key_cols), group_rows(
        [row for row in broker if row.ticker is not None], key_cols
    )
    for key in book.keys() | broker.keys():
        book_amount, broker_amount = (
            Decimal(total(row.amount for row in side[key])) if side[key] else None
            for side in (book, broker)
        )
        diff = (broker_amount or 0) - (book_amount or 0)
        checks = {
            "BOOK_MISSING": book_amount is None,
            "BROKER_MISSING": broker_amount is None,
            "DIFF": abs(diff) > 10,
            "MATCH": True,
        }
        row = Record(
            zip(key_cols.split(), key),
            book_amount=book_amount,
            broker_amount=broker_amount,
            diff=diff,
        )
        yield row.but(
            status=max(checks, key=checks.get),
            ex_date=next(iter(book[key]), EMPTY_RECORD).ex_date,
        )


class Cash(Archive, Securities):
    def flows(self, kind):
        return [
            row.but(
                src_file=row.file_path,
                prime=row.broker,
                security_id=row.bb_code,
                ticker=row.bb_code,
                **{
                    name: cash(row.get(name))
                    for name in ("amount", "net", "financing", "balance")
                },
                **{
                    name: parse_date_field(row, name)
                    for name in ("trade_date", "settle_date", "value_date")
                },
            )
            for row in self.rows(kind)
        ]

    def _book(self, event):
        return [
            row.but(ticker=row.bb_code, settle_date=row.date_settle)
            for row in self.table("cash_tickets")
            if row.event_name == event
            and row.prime in ("GS", "BOAML", "UBS", "JPM", "MS")
            if row.bb_code is not None and row.date_settle
        ]

    @cached_property
    def book_unwinds(self):
        closing_trades = [
            row
            for row in self._book("close trade")
            if row.on_swap == "SWAP" and row.trade_date
        ]
        return [
            row.but(amount=total([row.cash_local, row.accrued_fin]))
            for row in closing_trades
        ]

    @cached_property
    def _trade_days(self):
        return {
            row.key("fund prime settle_date trade_date") for row in self.book_unwinds
        }

    @property
    def scan_ledger(self):
        funds, dates = (
            {file[name] for file in self.scan_report_archive}
            for name in ("fund", "report_date")
        )
        tickets = [
            row
            for row in self.table("cash_tickets")
            if row.fund in funds and row.date_settle
        ]
        return [row for row in tickets if min(dates) <= row.date_settle <= max(dates)]

    @cached_property
    def cash_break_register(self):
        as_of_date = max(row.settle_date for row in self.reconcile_unwinds)
        breaks = []
        for key, rows in group_by_columns(
            self.reconcile_unwinds, "fund prime ticker trade_date"
        ):
            balance, open_break = 0, None
            for row in sorted(rows, key=lambda row: row.settle_date):
                balance += row.diff
                if open_break is None and abs(balance) > 10:
                    breaks.append(
                        open_break := key.but(
                            opened_on=row.settle_date,
                            opening_diff=balance,
                            cleared_on=None,
                        )
                    )
                if open_break is not None:
                    open_break.update(
                        last_diff=balance,
                        cleared_on=None if abs(balance) > 10 else row.settle_date,
                    )
                    open_break = None if open_break.cleared_on else open_break
        return [
            row.but(age_days=((row.cleared_on or as_of_date) - row.opened_on).days)
            for row in breaks
        ]

    @cached_property
    def lookback_reports(self):
        files = {
            "GS": self.latest("gs_activity"),
            "BOAML": self.latest("boaml_settle"),
            "UBS": self.latest("ubs_settle"),
        }
        rows = []
        for key, unwinds in group_by_columns(
            [row for row in self.book_unwinds if row.prime in files],
            "fund prime settle_date",
        ):
            window = {add_weekdays(key.settle_date, -lag) for lag in range(1, 6)}
            for day in window | {unwind.trade_date for unwind in unwinds}:
                path = files[key.prime].get((key.fund, day), EMPTY_RECORD).file_path
                rows.append(
                    key.but(
                        run_date=key.settle_date,
                        report_date=day,
                        file_path=path,
                        in_window=day in window,
                    )
                )
        return rows

    def _is_searched(self, row):
        if not row.settle_date:
            return False
        if row.kind in ("jpm_settle", "ms_settle"):
            return row.report_date == add_weekdays(row.settle_date, -1)
        window = [add_weekdays(row.settle_date, -lag) for lag in range(1, 6)]
        return (
            row.report_date in window
            or row.key("fund prime settle_date report_date") in self._trade_days
        )

    @cached_property
    def broker_unwinds(self):
        activity = index_first_by_key(
            [row for row in self.flows("ubs_activity") if row.ref],
            lambda r: r.key("fund report_date ref"),
        )
        ric_rows = [row for row in self.flows("gs_activity") if row.flag == "Close"] + [
            row.but(
                trade_date=activity.get(
                    row.key("fund report_date ref"), EMPTY_RECORD
                ).trade_date
            )
            for row in self.flows("ubs_settle")
            if row.is_own and row.cancel != "Cncelled"
        ]
        rows = [
            row.but(security_id=row.ric, ticker=self.ticker(row.ric, "RIC", "OVERRIDE"))
            for row in ric_rows
        ]
        rows += [row for row in self.flows("boaml_settle") if row.code == "REQY"]
        rows += [
            row
            for row in self.flows("jpm_settle")
            if (row.level, row.event) == ("Trade", "Unwind")
        ]
        rows += [
            row
            for row in self.flows("ms_settle")
            if row.is_own and row.event == "Unwind"
        ]
        return [row for row in rows if row.trade_date and self._is_searched(row)]

    @cached_property
    def broker_dividends(self):
        sedol_rows = []
        for row in self.flows("gs_cash"):
            if "DIVIDEND" in (row.event or "") and (row.currency, row.settle_date) == (
                "U S DOLLAR",
                row.report_date,
            ):
                sedol_rows.append(
                    row.but(
                        security_id=(
                            row.comment[-7:-1] if len(row.comment or "") >= 7 else None
                        )
                    )
                )
        for row in self.flows("ubs_cash"):
            if row.is_own and row.key("event code cancel") == (
                "Dividend",
                "Posting",
                None,
            ):
                sedol_match = search("SEDOL ([A-Z0-9]{6})", row.comment or "")
                sedol_rows.append(row.but(security_id=sedol_match and sedol_match[1]))
        next_day_rows = [
            row.but(ticker=self.ticker(row.security_id, "SEDOL")) for row in sedol_rows
        ]
        settled_key = ("Trade", "Dividend", "SETTLED")
        next_day_rows += [
            row.but(amount=row.net)
            for row in self.flows("jpm_settle")
            if row.key("level event status") == settled_key
        ]
        rows = [
            row.but(run_date=add_weekdays(row.report_date, 1)) for row in next_day_rows
        ]
        for row in self.flows("boaml_settle"):
            if row.code == "RDV" and row.settle_date == add_weekdays(
                row.report_date, 2
            ):
                rows.append(row.but(run_date=row.settle_date))
        rows = [
            row.but(book_date=row.settle_date)
            for row in rows
            if row.settle_date and row.report_date.weekday() < 5
        ]
        ms_lines = group_rows(self.flows("ms_settle"), "file_path")
        for file in self.fallback_report:
            for row in ms_lines[file.key("file_path")]:
                if (
                    row.is_own
                    and row.event == "Dividend"
                    and row.settle_date == add_weekdays(file.run_date, -1)
                ):
                    rows.append(
                        row.but(run_date=file.run_date, book_date=row.value_date)
                    )
        return rows

    @cached_property
    def reset_financing(self):
        next_day_rows = [
            row
            for row in self.flows("gs_activity")
            if (row.event, row.settle_date) == ("Financing Payment", row.report_date)
            if (row.report_date + timedelta(1)).day == 1
        ]
        unsettled_key = ("Trade", "Reset", "UNSETTLED")
        next_day_rows += [
            row.but(amount=row.net)
            for row in self.flows("jpm_settle")
            if row.key("level event status") == unsettled_key
        ]
        settle_day_rows = [
            row
            for row in self.flows("boaml_settle")
            if (row.event, row.code) == ("Reset", "RFIN")
        ]
        settle_day_rows += [
            row.but(amount=row.financing)
            for row in self.flows("ms_settle")
            if row.is_own and row.event == "Reset"
        ]
        rows = [
            row.but(run_date=add_weekdays(row.report_date, 1))
            for row in next_day_rows
            if row.report_date.weekday() < 5
        ]
        rows += [
            row.but(run_date=row.settle_date)
            for row in settle_day_rows
            if self._is_searched(row)
        ]
        return [
            key.but(
                amount=amount,
                month_label=f"{key.run_date.replace(day=1) - timedelta(1):%b %y}",
            )
            for key, group in group_by_columns(rows, "fund prime run_date")
            if (amount := total(row.amount for row in group))
        ]

    @cached_property
    def reconcile_unwinds(self):
        return list(
            reconcile_amounts(
                self.book_unwinds,
                self.broker_unwinds,
                "fund prime settle_date ticker trade_date",
            )
        )

    @cached_property
    def stream_cash_breaks(self):
        return [row for row in self.reconcile_unwinds if row.status != "MATCH"]

    @cached_property
    def rank_breaks(self):
        return self._ranked(self.stream_cash_breaks)

    @staticmethod
    def _ranked(breaks):
        groups = group_rows(
            sorted(breaks, key=lambda r: (-abs(r.diff), r.ticker, r.trade_date)),
            "fund prime settle_date",
        )
        return [
            row.but(row_no=row_no)
            for rows in groups.values()
            for row_no, row in enumerate(rows, 1)
        ]

    @cached_property
    def reconcile_dividends(self):
        broker_groups = group_rows(self.broker_dividends, "fund prime book_date")
        book = []
        for row in (
            row for row in self._book("cash dividend") if row.currency == "USD"
        ):
            if row.prime in ("JPM", "MS"):
                run_dates = {
                    line.run_date
                    for line in broker_groups[row.key("fund prime settle_date")]
                }
            else:
                run_dates = [
                    add_weekdays(row.settle_date, 0 if row.prime == "BOAML" else 1)
                ]
            book += [
                row.but(
                    run_date=day, amount=row.cash_local, ex_date=row.date_trade_entry
                )
                for day in run_dates
            ]
        return list(
            reconcile_amounts(
                book, self.broker_dividends, "fund prime run_date ticker settle_date"
            )
        )

    @cached_property
    def break_totals(self):
        return [
            key.but(
                within_total=round(
                    sum(row.diff for row in rows if row.status == "MATCH"), 2
                ),
                over_total=round(
                    sum(row.diff for row in rows if row.status == "DIFF"), 2
                ),
                overall_total=round(sum(row.diff for row in rows), 2),
                break_count=sum(row.status != "MATCH" for row in rows),
            )
            for key, rows in group_by_columns(
                self.reconcile_unwinds, "fund prime settle_date"
            )
        ]

    @cached_property
    def cash_break_report(self):
        unwinds = self._ranked(self.reconcile_unwinds)
        rows = [
            row.but(run_date=row.settle_date, section="UNWIND", label=row.status)
            for row in unwinds
        ]
        for totals in self.break_totals:
            line = Record(
                fund=totals.fund,
                prime=totals.prime,
                run_date=totals.settle_date,
                section="TOTAL",
            )
            sums = zip(
                ("WITHIN", "OVER", "ALL"),
                totals.key("within_total over_total overall_total"),
            )
            rows += [
                line.but(row_no=row_no, label=label, diff=diff)
                for row_no, (label, diff) in enumerate(sums, 1)
            ]
        rows += [
            row.but(
                section="INTEREST", row_no=1, label=row.month_label, diff=row.amount
            )
            for row in self.reset_financing
        ]
        dividends = sorted(
            self.reconcile_dividends, key=lambda row: row.key("ticker settle_date")
        )
        for group in group_rows(dividends, "fund prime run_date").values():
            rows += [
                r.but(
                    section="DIVIDEND", row_no=n, label=r.status, trade_date=r.ex_date
                )
                for n, r in enumerate(group, 1)
            ]
        return rows

    @cached_property
    def cash_balances(self):
        key_cols, balances = "fund report_date broker", {}
        for file in (
            file
            for file in self.latest_report
            if file.kind in ("gs_cash", "boaml_physical", "ubs_balance")
        ):
            balances |= {
                (*file.key(key_cols), currency): 0
                for currency in ("USD", "HKD", "SGD", "IDR", "THB", "NOK")
            }
        gs_currency_codes = {
            ("Settle Date Summary", "U S DOLLAR"): "USD",
            ("Trade Date Summary", "SINGAPORE DOLLAR"): "SGD",
            ("Trade Date Summary", "HONG KONG DOLLAR"): "HKD",
        }
        for row in reversed(self.flows("gs_cash")):
            if currency := gs_currency_codes.get((row.sheet_name, row.currency)):
                balances[*row.key(key_cols), currency] = row.balance or 0
        for row in self.flows("boaml_physical") + [
            row for row in self.flows("ubs_balance") if row.is_own
        ]:
            key = row.key(f"{key_cols} currency")
            balances[key] = balances.get(key, 0) + (row.balance or 0)
        return [
            Record(zip(f"{key_cols} currency".split(), key), balance=value)
            for key, value in balances.items()
            if key[3]
        ]

    @cached_property
    def broker_margin(self):
        labels = {
            "cash": "BALANCE AVAILABLE AFTER INTRA TRANSFER",
            "margin": "END OF DAY BALANCE (AFTER DEDUCTIONS OF MARGIN UTILISED)",
        }
        rows = []
        for file in self.latest("gs_margin").values():
            non_empty_sheets = [
                list(grid.values())
                for _, grid in sheets(file)
                if any(map(any, grid.values()))
            ]
            lines = non_empty_sheets[-1] if non_empty_sheets else []
            totals = next((line for line in lines if line[:1] == ["TOTAL"]), [])
            total_by_label = {
                label: value
                for line in reversed(lines)
                for label, value in zip(line, totals)
            }
            rows.append(
                file.but(
                    currency="INR",
                    **{
                        name: cash(total_by_label.get(label))
                        for name, label in labels.items()
                    },
                )
            )
        return [row for row in rows if (row.cash, row.margin) != (None, None)]

"""Brute-force reference implementation of the month-end reconciliations, computed per workbook and per lot."""

import re
from functools import cached_property
from itertools import count, takewhile

from tests.bruteforce.basics import (
    Record,
    cash,
    group_by_columns,
    first,
    group_rows,
    null_safe_subtract,
    parse_float,
    over,
    truncate_sedol,
    null_safe_product,
    total,
)
from tests.bruteforce.cash import Cash
from tests.bruteforce.reports import sheets


def normalize_swap_id(swap_id):
    return swap_id and swap_id.replace(".USDDEC30", "").replace("_N", "_n").replace(
        "F.BK", "_f.BK"
    ).replace("N.BK", "_n.BK")


def get_first_cell(cells):
    return cells[0] if cells else None


def words(name):
    return {word.upper() for word in re.findall("[A-Za-z0-9]+", name or "")}


class MonthEnd(Cash):
    @cached_property
    def lots(self):
        lots = []
        for lot in self.table("book_holdings"):
            quantity = None if lot.quantity_adj is None else float(lot.quantity_adj)
            close_price = over(lot.price_local_now, lot.fx_rate_now)
            cost_price = over(lot.price_local_adj, lot.fx_rate_adj)
            metrics = {
                "value": null_safe_product(quantity, close_price),
                "paid": null_safe_product(quantity, cost_price),
                "profit": null_safe_product(
                    quantity, null_safe_subtract(close_price, cost_price)
                ),
            }
            lots.append(
                lot.but(
                    valuation_date=lot.holding_date,
                    ticker=lot.bb_code,
                    close=close_price,
                    **metrics,
                )
            )
        return [lot for lot in lots if lot.ticker is not None]

    @cached_property
    def admin_valuations(self):
        rows = []
        for row in self.rows("admin_valuation"):
            row = row.but(valuation_date=row.report_date, amount=cash(row.amount))
            if row.product == "CFD":
                security_id = normalize_swap_id(row.security_id)
                rows.append(
                    row.but(
                        security_id=security_id,
                        ticker=self.ticker(security_id, "OVERRIDE", "RIC"),
                    )
                )
            elif row.product == "EQYLST":
                security_id = (
                    truncate_sedol(row.security_id)
                    if len(row.security_id or "") == 7
                    else row.security_id
                )
                rows.append(
                    row.but(
                        security_id=security_id,
                        ticker=self.ticker(security_id, "OVERRIDE", "ISIN", "SEDOL"),
                    )
                )
        return rows

    @cached_property
    def clean_rics(self):
        swaps = [
            row
            for row in self.rows("admin_valuation")
            if row.product == "CFD" and row.security_id
        ]
        groups = group_by_columns(
            [row.but(ric=normalize_swap_id(row.security_id)) for row in swaps],
            "security_id ric",
        )
        return [
            key.but(ticker=self.ticker(key.ric, "RIC"), line_count=len(rows))
            for key, rows in groups
        ]

    @cached_property
    def unmapped_securities(self):
        rows_by_origin = {
            "UNWIND": self.broker_unwinds,
            "DIVIDEND": self.broker_dividends,
            "VALUATION": self.admin_valuations,
        }
        unmapped_rows = [
            row.but(origin=origin)
            for origin, rows in rows_by_origin.items()
            for row in rows
            if row.ticker is None
        ]
        return [
            key.but(
                name=min((row.name for row in rows if row.name), default=None),
                line_count=len(rows),
                fund_count=len({row.fund for row in rows}),
            )
            for key, rows in group_by_columns(unmapped_rows, "origin security_id")
        ]

    @cached_property
    def suggest_ticker_mappings(self):
        candidates = [
            (listing.ticker, words(listing.sec_name))
            for listing in self.lines("listing")
            if listing.ticker is not None
        ]
        rows = []
        for row in (
            row
            for row in self.unmapped_securities
            if row.security_id and words(row.name)
        ):
            query_tokens = words(row.name)
            best_scores = dict(
                sorted(
                    (ticker, len(query_tokens & tokens) / len(query_tokens | tokens))
                    for ticker, tokens in candidates
                )
            )
            ranked_tickers = sorted(
                (ticker for ticker in best_scores if best_scores[ticker] >= 0.5),
                key=lambda ticker: -best_scores[ticker],
            )
            rows += [
                row.but(rank_no=rank, ticker=ticker, similarity=best_scores[ticker])
                for rank, ticker in enumerate(ranked_tickers[:3], 1)
            ]
        return rows

    def _sheets(self, kind):
        files = [file for file in self.latest_report if file.kind == kind]
        return [
            (file.but(valuation_date=file.report_date), sheet_name, grid)
            for file in files
            for sheet_name, grid in sheets(file)
        ]

    @cached_property
    def nav_swap_lines(self):
        rows = []
        for file, sheet_name, grid in self._sheets("nav_pack"):
            swap_row_nos = [
                row_no
                for row_no, cells in grid.items()
                if (get_first_cell(cells) or "").count(".") == 2
            ]
            if sheet_name.startswith("EQD_") and swap_row_nos:
                for row_no in takewhile(
                    lambda row_no: get_first_cell(grid.get(row_no)),
                    count(swap_row_nos[0]),
                ):
                    line = dict(zip(grid.get(swap_row_nos[0] - 1, []), grid[row_no]))
                    row = file.but(
                        prime=sheet_name[4:],
                        row_no=row_no,
                        security_id=line.get("Security"),
                        name=line.get("Description"),
                    )
                    row.update(
                        quantity=cash(line.get("SSNC Contracts")),
                        mtm=cash(line.get("SSNC OTE")),
                    )
                    row.update(close_price=parse_float(line.get("SSNC Closing Price")))
                    rows.append(
                        row.but(adjustment=cash(line.get("Adjusted OTE Difference")))
                    )
        return rows

    @cached_property
    def admin_dividend_accruals(self):
        account_lookup = group_rows(self.table("fund_accounts"), "fund account")
        rows = []
        for file, sheet_name, grid in self._sheets("nav_pack"):
            data_row_nos = [
                row_no
                for row_no in grid
                if row_no > 14
                and any(grid[row_no])
                and sheet_name == "Accrued Dividend Break Summary"
            ]
            for row_no in takewhile(
                lambda row_no: "Overall" not in (get_first_cell(grid[row_no]) or ""),
                data_row_nos,
            ):
                line = dict(zip(grid[14], grid[row_no]))
                security_id, account = normalize_swap_id(
                    line.get("Investment Id")
                ), line.get("Cash Account")
                row = file.but(
                    row_no=row_no,
                    security_id=security_id,
                    account=account,
                    amount=cash(line.get("Accrued Amount")),
                )
                row["ticker"] = first(
                    self.ticker(security_id, "RIC", "ISIN"),
                    self.ticker(truncate_sedol(security_id), "SEDOL"),
                )
                rows.append(
                    row.but(
                        prime=min(
                            (
                                fund_account.broker
                                for fund_account in account_lookup[file.fund, account]
                            ),
                            default=None,
                        )
                    )
                )
        return rows

    def _valuation_breaks(self, product, lots, value_column, book_group_columns):
        join_keys = "fund valuation_date ticker"
        month_ends = self.latest("admin_valuation")
        book_by_key = group_rows(
            [lot for lot in lots if lot.key("fund valuation_date") in month_ends],
            join_keys,
        )
        admin_by_key = group_rows(
            [
                row
                for row in self.admin_valuations
                if row.product == product and row.ticker is not None
            ],
            join_keys,
        )
        rows = []
        for key in book_by_key.keys() | admin_by_key.keys():
            row = Record(
                zip(join_keys.split(), key),
                status="ADMIN_MISSING" if book_by_key[key] else "BOOK_MISSING",
            )
            if book_by_key[key]:
                row["book_quantity"] = total(
                    lot.quantity_adj for lot in book_by_key[key]
                )
                row["book_value"] = total(lot[value_column] for lot in book_by_key[key])
            if len(group_rows(book_by_key[key], book_group_columns)) == 1:
                row.update(
                    book_price=book_by_key[key][0].price_local_now,
                    fx_rate=book_by_key[key][0].fx_rate_now,
                )
            if admin_by_key[key]:
                row["admin_value"] = total(line.amount for line in admin_by_key[key])
            if book_by_key[key] and admin_by_key[key]:
                row["diff"] = round(float(row.admin_value) - row.book_value, 2)
                row["status"] = "DIFF" if abs(row.diff) > 10 else "MATCH"
            rows.append(row)
        rows.sort(key=lambda row: (row.diff is None, -(row.diff or 0), row.ticker))
        return [
            r.but(rank_no=rank)
            for partition in group_rows(rows, "fund valuation_date").values()
            for rank, r in enumerate(partition, 1)
        ]

    @cached_property
    def reconcile_swap_valuation(self):
        swaps = [lot for lot in self.lots if lot.on_swap == "SWAP"]
        return self._valuation_breaks(
            "CFD",
            swaps,
            "profit",
            "sec_name curr_underlying price_local_now fx_rate_now",
        )

    @cached_property
    def reconcile_physical_valuation(self):
        physicals = [
            lot
            for lot in self.lots
            if lot.on_swap == "PHYSICAL" and "CASH" not in lot.ticker
        ]
        return self._valuation_breaks(
            "EQYLST", physicals, "value", "price_local_now fx_rate_now"
        )

    @cached_property
    def reconcile_nav_swaps(self):
        book_rows = [
            lot.but(party="book") for lot in self.lots if lot.on_swap == "SWAP"
        ]
        admin_rows = [
            r.but(
                party="admin",
                ticker=self.ticker(normalize_swap_id(r.security_id), "OVERRIDE", "RIC"),
            )
            for r in self.nav_swap_lines
        ]
        adjustment_rows = [
            file.but(
                party="adjustments",
                prime=file.broker,
                ticker=cells[0],
                adjustment=cash(cells[1]),
            )
            for file, sheet_name, grid in self._sheets("book_adjust")
            for cells in grid.values()
            if sheet_name == "summary" and len(cells) > 1 and cash(cells[1]) is not None
        ]
        month_ends, rows = self.latest("nav_pack"), []
        for key, group in group_by_columns(
            book_rows + admin_rows + adjustment_rows, "fund valuation_date prime ticker"
        ):
            lots, admin_lines, adjustments = (
                [r for r in group if r.party == party]
                for party in ("book", "admin", "adjustments")
            )
            key.update(
                book_quantity=total(lot.quantity_adj for lot in lots),
                book_mtm=total(lot.profit for lot in lots),
            )
            key.update(
                {
                    f"admin_{field}": total(line[field] for line in admin_lines)
                    for field in ("quantity", "mtm", "adjustment")
                }
            )
            if len(group_rows(lots, "sec_name close")) <= 1:
                key["book_open"] = (
                    over(total(lot.paid for lot in lots), float(key.book_quantity)) or 0
                )
                key["book_close"] = total(lot.close for lot in lots[:1])
            if len(admin_lines) <= 1:
                key["admin_close"] = total(line.close_price for line in admin_lines)
            key["diff"] = round(
                key.book_mtm - float(key.admin_mtm) - float(key.admin_adjustment), 2
            )
            if key.key("fund valuation_date") in month_ends and None not in (
                key.prime,
                key.ticker,
            ):
                rows.append(
                    key.but(
                        book_adjustment=total(entry.adjustment for entry in adjustments)
                    )
                )
        return rows

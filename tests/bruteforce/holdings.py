"""Brute-force reference implementation of positions and financing spreads, computed row by row for each broker."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from statistics import mean

from tests.bruteforce.basics import (
    null_safe_abs,
    group_by_columns,
    first,
    index_first_by_key,
    group_rows,
    null_safe_subtract,
    parse_float,
    over,
    truncate_sedol,
    null_safe_product,
    remove_substring,
)
from tests.bruteforce.reports import Archive, parse_date_field
from tests.bruteforce.securities import EMPTY_RECORD, Securities

NUMERIC_FIELDS = """quantity balance net_price_local net_price_usd net_notional_local net_notional_usd fx_rate inverse_fx rate
    spread long_spread short_spread borrow accrued_interest_usd accrued_div_usd div_pct""".split()
SECTION_BY_BROKER = {
    "GS": "GS",
    "GSI": "GS",
    "BBG": "BBG",
    "BOAML": "BOAML",
    "BOAML-PT": "BOAML",
    "CS": "CS",
    "CICC": "CICC",
}
SIGN_BY_SIDE = {"L": 1, "S": -1}


def side(is_long):
    return "L" if is_long else "S"


def unsigned(row):
    return row.but(
        net_notional_local=null_safe_abs(row.net_notional_local),
        net_notional_usd=null_safe_abs(row.net_notional_usd),
    )


def signed_by_flag(row):
    return row.but(
        side=row.flag, quantity=abs(row.quantity) * (-1 if row.flag == "S" else 1)
    )


def compute_weighted_spreads(lots):
    valid_lots = [
        lot for lot in lots if None not in lot.key("security_id spread weight")
    ]
    return [
        key.but(
            spread=sum(lot.spread * lot.weight for lot in group) / total_weight,
            total_weight=total_weight,
            ric=group[0].ric,
        )
        for key, group in group_by_columns(
            valid_lots, "fund report_date src security_id side"
        )
        if (total_weight := sum(lot.weight for lot in group))
    ]


class Holdings(Archive, Securities):
    def numeric(self, *kinds):
        return [
            row.but(**{name: parse_float(row.get(name)) for name in NUMERIC_FIELDS})
            for row in self.rows(*kinds)
        ]

    def drafts(self, kind, own=False, is_open=False):
        """Return the report rows of ``kind`` with the defaults common to most layouts applied."""
        src = kind.split("_")[0].upper()
        on_swap = "SWAP" if kind.endswith("swap") else "PHYSICAL"
        return [
            row.but(
                src_file=row.file_path,
                src=src,
                prime=src,
                on_swap=on_swap,
                maturity=parse_date_field(row, "maturity"),
            ).but(
                sedol=truncate_sedol(row.sedol),
                side=side(row.quantity is not None and row.quantity >= 0),
            )
            for row in self.numeric(kind)
            if (row.is_own or not own) and (row.quantity or not is_open)
        ]

    @cached_property
    def swap_type(self):
        return {
            row.fund: "SWAP_FF" for row in self.table("fund_accounts") if row.swap_ff
        }

    @cached_property
    def holdings_gs_swaps(self):
        futures_by_ric = index_first_by_key(
            self.lines("future"), lambda future: future.ric
        )
        current_swaps = [
            row
            for row in self.whole_master
            if not row.change_date and (row.sedol or "").startswith("_SWAP")
        ]
        index_swaps_by_code = index_first_by_key(current_swaps, lambda row: row.bb_code)
        rows = []
        for row in (row for row in self.drafts("gs_swap") if row.bb_code or row.ric):
            if ":NS" in (row.ric or ""):
                row["bb_code"] = first(
                    futures_by_ric.get(row.ric, EMPTY_RECORD).ticker, row.ric
                )
            if index_swap := index_swaps_by_code.get(f"{row.bb_code} Index"):
                row["bb_code"] = remove_substring(index_swap.bb_code_long, " Equity")
            row.update(
                side=side(row.flag == "Long"),
                on_swap=self.swap_type.get(row.fund, "SWAP"),
            )
            row.update(
                ref_rate=over(row.rate, 100),
                ref_spread=over(row.spread, 10000 * SIGN_BY_SIDE[row.side]),
            )
            row["net_price_local"] = null_safe_product(row.net_price_usd, row.fx_rate)
            rows.append(
                row.but(
                    net_notional_local=null_safe_product(
                        row.net_notional_usd, row.fx_rate
                    )
                )
            )
        return rows

    @cached_property
    def holdings_gs_custody(self):
        rows = []
        for row in (
            row for row in self.drafts("gs_custody") if row.product in ("EQ", "FU")
        ):
            row.update(side=row.flag, sedol=row.sedol or truncate_sedol(row.sedol2))
            if row.layout == "gs_custody":
                rows.append(
                    row.but(isin=row.isin or row.isin2, fx_rate=over(1, row.inverse_fx))
                )
            elif row.bb_code:
                rows.append(
                    row.but(
                        bb_code=remove_substring(
                            row.alt_code if row.product == "FU" else row.bb_code,
                            " Equity",
                        )
                    )
                )
        return rows

    @cached_property
    def holdings_gs(self):
        return self.holdings_gs_swaps + self.holdings_gs_custody

    @cached_property
    def holdings_cs(self):
        swaps = [row for row in self.drafts("cs_swap", own=True) if row.entity]
        physicals = self.drafts("cs_physical", own=True)
        for row in swaps:
            row["side"] = side((row.flag or "").lower() == "long")
            row.update(
                ref_rate=over(row.rate, 100),
                ref_spread=over(row.spread, 10000 * SIGN_BY_SIDE[row.side]),
            )
            if (row.fx_rate or 0) > 0:
                row["fx_rate"] = (
                    1 / row.fx_rate if row.curr_underlying == "AUD" else row.fx_rate
                )
                row["net_price_local"] = null_safe_product(
                    row.net_price_usd, row.fx_rate
                )
        for row in physicals:
            row["side"] = side((row.quantity or 0) > 0)
            if row.sedol and len(row.sedol) < 6 and row.curr_underlying == "JPY":
                row.update(bb_code=f"{row.sedol} JP", sedol=None)
        return [unsigned(row) for row in swaps + physicals]

    @cached_property
    def holdings_boaml(self):
        physicals = [
            row
            for row in self.drafts("boaml_physical")
            if (row.product, row.code) == ("Equities", "PHYSICAL")
        ]
        rows = [row.but(side=side(row.flag in ("l", "L"))) for row in physicals]
        for row in self.drafts("boaml_swap", own=True, is_open=True):
            row["on_swap"] = (
                "SWAP"
                if row.product == "Equity Index"
                else self.swap_type.get(row.fund, "SWAP")
            )
            row["net_notional_local"] = null_safe_product(
                row.net_price_local, row.quantity
            )
            row["net_notional_usd"] = null_safe_product(row.net_price_usd, row.quantity)
            rows.append(row.but(bb_code=remove_substring(row.bb_code, " Index")))
        futures_by_ticker = index_first_by_key(
            self.lines("future"), lambda future: future.ticker
        )
        for row in self.drafts("boaml_futures", own=True):
            ticker = remove_substring(row.bb_code, " EQUITY")
            if contracts := over(
                row.balance, futures_by_ticker.get(ticker, EMPTY_RECORD).multiplier
            ):
                rows.append(
                    row.but(
                        bb_code=ticker, quantity=contracts, side=side(contracts > 0)
                    )
                )
        return [
            row.but(fx_rate=over(row.net_price_local, max(row.net_price_usd or 0, 0)))
            for row in rows
        ]

    @cached_property
    def holdings_ubs(self):
        accounts = {
            row.key("fund broker account account_role")
            for row in self.table("fund_accounts")
        }
        swaps = [
            unsigned(row).but(
                bb_code=row.bb_code or (row.alt_code and f"{row.alt_code} IS")
            )
            for row in self.drafts("ubs_swap", own=True, is_open=True)
        ]
        physicals = [
            row.but(sedol=row.stated.get("sedol"))
            for row in self.drafts("ubs_physical", own=True, is_open=True)
            if (row.fund, "UBS", row.account_id, "physical") in accounts
        ]
        return [row for row in swaps + physicals if row.name]

    @cached_property
    def holdings_jpm(self):
        swaps = [
            row.but(
                ref_spread=over(row.spread, 100 * SIGN_BY_SIDE[row.side]),
                ref_rate=over(row.rate, 100),
            )
            for row in self.drafts("jpm_swap", own=True, is_open=True)
            if row.bb_code or row.sedol
        ]
        physicals = [
            signed_by_flag(row)
            for row in self.drafts("jpm_physical", own=True, is_open=True)
            if row.sedol
        ]
        return [unsigned(row) for row in swaps + physicals]

    @cached_property
    def holdings_ms(self):
        return [
            row.but(
                on_swap={"PB": "PHYSICAL", "EQS": "SWAP"}.get(row.code),
                net_price_local=over(row.net_notional_local, row.quantity),
                net_price_usd=over(row.net_notional_usd, row.quantity),
            )
            for row in map(
                unsigned,
                map(
                    signed_by_flag, self.drafts("ms_positions", own=True, is_open=True)
                ),
            )
        ]

    @cached_property
    def holdings_cicc(self):
        return [
            unsigned(row).but(
                bb_code=remove_substring(row.bb_code, " Equity"),
                net_price_usd=over(row.net_price_local, row.fx_rate),
                net_price_local=null_safe_abs(row.net_price_local),
                ref_spread=(
                    None
                    if (row.spread, row.side) == (0, "S")
                    else over(row.spread, 10000)
                ),
                ref_rate=over(row.rate, 100 * SIGN_BY_SIDE[row.side]),
            )
            for row in self.drafts("cicc_swap", own=True, is_open=True)
            if row.bb_code or row.sedol
        ]

    @cached_property
    def holdings_bbg(self):
        prime_by_file, rows = {}, []
        for row in self.drafts("bbg_positions"):
            prime_by_file[row.file_path] = SECTION_BY_BROKER.get(
                row.label, prime_by_file.get(row.file_path)
            )
            if (
                row.flag
                and row.label
                and not row.label.startswith(("{cash}", "{accrual}"))
            ):
                row.update(
                    prime=prime_by_file[row.file_path],
                    on_swap="SWAP" if row.flag == "SWAP" else "PHYSICAL",
                )
                row["bb_code"] = (
                    row.label.replace(" [NOSH]", "").replace("[", "").replace("]", "")
                )
                row["net_price_usd"] = null_safe_product(
                    row.net_price_local, row.inverse_fx
                )
                row["net_notional_local"] = null_safe_product(
                    row.quantity, row.net_price_local
                )
                rows.append(
                    unsigned(
                        row.but(
                            net_notional_usd=null_safe_product(
                                row.quantity, row.net_price_usd
                            )
                        )
                    )
                )
        return rows

    @cached_property
    def assign_row_ids(self):
        sources = "gs cs boaml ubs jpm ms cicc bbg".split()
        rows = [
            row for source in sources for row in getattr(self, f"holdings_{source}")
        ]
        count_by_fund = Counter()
        for row in sorted(
            rows,
            key=lambda r: (
                r.report_date,
                sources.index(r.src.lower()),
                r.src_file,
                r.line_no,
            ),
        ):
            count_by_fund[row.fund] += 1
            row["h_ref"] = count_by_fund[row.fund]
        return rows

    @cached_property
    def apply_security_overrides(self):
        overrides_by_name = index_first_by_key(
            self.reference("name_override"), lambda row: row.match_text
        )
        swaps_by_ticker = index_first_by_key(
            [r for r in self.master if "_SWAP_" in (r.sedol or "")],
            lambda r: remove_substring(r.bb_code, " Index"),
        )
        blocked_isins = {row.match_text for row in self.reference("blocked_isin")}
        rows = []
        for row in self.assign_row_ids:
            ticker, sedol = overrides_by_name.get(row.name, row).key("bb_code sedol")
            new_ids = (
                ticker,
                first(swaps_by_ticker.get(ticker, EMPTY_RECORD).sedol, sedol),
                None if row.isin in blocked_isins else row.isin,
            )
            rows.append(
                row.but(
                    bb_code=new_ids[0],
                    sedol=new_ids[1],
                    isin=new_ids[2],
                    changed=new_ids != row.key("bb_code sedol isin"),
                )
            )
        return rows

    @cached_property
    def resolve_primary_listing(self):
        return list(self.resolved(self.apply_security_overrides))

    def _boaml_lots(self, dated_files):
        rows_by_file = group_rows(
            self.numeric("boaml_rates", "boaml_extract"), "file_path"
        )
        for report_date, file in dated_files:
            for row in (
                row
                for row in rows_by_file[file.key("file_path")]
                if row.is_own or row.kind == "boaml_rates"
            ):
                security_id = row.sedol or row.ric or row.internal_id
                row = row.but(
                    report_date=report_date,
                    src="BOAML",
                    spread=over(
                        null_safe_subtract(row.long_spread, row.short_spread), 100
                    ),
                )
                row.update(
                    security_id=(
                        truncate_sedol(security_id)
                        if len(security_id or "") == 7
                        else security_id
                    )
                )
                yield row.but(
                    side=side((row.quantity or 0) >= 0),
                    weight=null_safe_abs(row.quantity),
                )

    def _ms_lots(self, predicate, transform_spread):
        lots = []
        for row in self.numeric("ms_rates"):
            row.update(
                trade_date=parse_date_field(row, "trade_date"),
                side=side("Long" in (row.basket or "")),
            )
            if (
                row.is_own
                and row.event in ("O", "FIX")
                and row.spread
                and row.trade_date
                and predicate(row)
            ):
                row.update(
                    report_date=row.trade_date,
                    src="MS",
                    security_id=row.ric,
                    weight=row.quantity,
                )
                lots.append(
                    row.but(
                        spread=transform_spread(
                            row.spread / 10000 * SIGN_BY_SIDE[row.side]
                        )
                    )
                )
        return index_first_by_key(
            lots, lambda lot: lot.key("fund report_date ric side spread quantity")
        ).values()

    @cached_property
    def weighted_spreads(self):
        boaml_lots = self._boaml_lots(
            (file.run_date, file)
            for file in self.fallback_report
            if file.broker == "BOAML"
        )
        ubs_lots = [
            row.but(
                src="UBS",
                security_id=row.sedol,
                spread=over(null_safe_subtract(row.spread, row.borrow), 100),
                weight=null_safe_abs(row.quantity),
            )
            for row in self.drafts("ubs_rates", own=True)
        ]
        return compute_weighted_spreads(
            [
                *boaml_lots,
                *ubs_lots,
                *self._ms_lots(lambda row: row.trade_date == row.report_date, float),
            ]
        )

    @cached_property
    def spread_history(self):
        latest_date_by_fund = dict(sorted(self.latest("ms_rates")))
        boaml_lots = self._boaml_lots(
            (report_date, file)
            for (_, report_date), file in self.served_rate_files(
                "boaml_extract"
            ).items()
        )
        spreads = compute_weighted_spreads(
            [
                *boaml_lots,
                *self._ms_lots(
                    lambda row: row.report_date == latest_date_by_fund[row.fund], abs
                ),
            ]
        )
        return [row.but(rate_date=row.report_date) for row in spreads]

    @cached_property
    def mean_spreads(self):
        jpm_lots = [
            row.but(spread=over(row.spread, -100))
            for row in self.drafts("jpm_rates")
            if row.flag == "S"
        ]
        cicc_lots = [
            r.but(
                spread=over(r.spread, 10000),
                bb_code=remove_substring(r.bb_code, " Equity"),
            )
            for r in self.drafts("cicc_swap")
        ]
        lots = [
            lot for lot in jpm_lots + cicc_lots if None not in (lot.bb_code, lot.spread)
        ]
        groups = group_by_columns(lots, "fund report_date src bb_code")
        return [
            key.but(spread=mean(lot.spread for lot in group), lot_count=len(group))
            for key, group in groups
        ]

    @cached_property
    def attach_spreads(self):
        weighted_spread_lookup = {
            row.key("fund report_date src side security_id"): row.spread
            for row in self.weighted_spreads
        }
        mean_spread_lookup = {
            row.key("fund report_date src bb_code"): row.spread
            for row in self.mean_spreads
        }
        own_accounts = {
            row.key("fund broker account") for row in self.table("fund_accounts")
        }
        loan_rows = [
            row
            for row in self.read_zipped_reports
            if row.key("fund broker account") in own_accounts and row.cusip
        ]
        loan_lookup = index_first_by_key(
            loan_rows, lambda row: row.key("fund report_date cusip")
        )
        loan_report_keys = {
            file.key("fund report_date")
            for file in self.scan_report_archive
            if file.kind == "ms_loan"
        }

        def resolve_spread(row):
            spread_by_id_field = {
                id_field: weighted_spread_lookup.get(
                    row.key(f"fund report_date src side {id_field}")
                )
                for id_field in ("sedol", "ric", "internal_id")
            }
            if row.src == "BOAML":
                return first(*spread_by_id_field.values(), over(row.spread, 100), 0.0)
            if row.src == "UBS":
                return spread_by_id_field["sedol"]
            if row.src == "JPM":
                is_spread_missing = (row.side, row.ref_spread) == ("S", 0)
                return (
                    mean_spread_lookup.get(row.key("fund report_date src bb_code"))
                    if is_spread_missing
                    else row.ref_spread
                )
            if row.key("fund report_date") not in loan_report_keys:
                return spread_by_id_field["ric"]
            return (
                over(
                    loan_lookup.get(
                        row.key("fund report_date cusip"), EMPTY_RECORD
                    ).rate,
                    100,
                )
                if row.side == "S"
                else None
            )

        swaps = [
            row
            for row in self.holdings_boaml + self.holdings_ubs + self.holdings_jpm
            if row.on_swap != "PHYSICAL"
        ]
        return [
            row.but(ref_spread=resolve_spread(row)) for row in swaps + self.holdings_ms
        ]

    @cached_property
    def flag_expiring(self):
        rows_with_maturity = [
            row.but(days_left=(row.maturity - row.report_date).days)
            for row in self.assign_row_ids
            if row.maturity
        ]
        return [row for row in rows_with_maturity if row.days_left <= 7]

    @cached_property
    def consolidate_holdings(self):
        spread_lookup = {
            row.key("src_file line_no"): row.ref_spread for row in self.attach_spreads
        }
        expiring_keys = {row.key("src_file line_no") for row in self.flag_expiring}
        return [
            row.but(
                ref_spread=spread_lookup.get(row_key, row.ref_spread),
                is_expiring=row_key in expiring_keys,
            )
            for row in self.resolve_primary_listing
            for row_key in [row.key("src_file line_no")]
        ]

    @cached_property
    def reconcile_positions(self):
        broker_rows = [
            row.but(party="broker")
            for row in self.consolidate_holdings
            if row.src != "BBG"
        ]
        reported_keys = {row.key("fund report_date prime") for row in broker_rows}
        lots = [
            lot
            for lot in self.table("book_holdings")
            if lot.key("fund holding_date prime") in reported_keys
        ]
        book_rows = [
            lot.but(
                party="book", report_date=lot.holding_date, quantity=lot.quantity_adj
            )
            for lot in self.resolved(lots)
        ]
        rows = []
        for key, group in group_by_columns(
            [row for row in broker_rows + book_rows if row.z_sedol],
            "fund report_date prime z_sedol",
        ):
            for (party,), positions in group_rows(group, "party").items():
                quantity = sum(
                    Decimal(str(position.quantity or 0)) for position in positions
                )
                key[f"{party}_quantity"] = quantity.quantize(
                    Decimal("0.0001"), ROUND_HALF_UP
                )
            key["diff"] = (key.broker_quantity or 0) - (key.book_quantity or 0)
            status_conditions = {
                "BOOK_MISSING": key.book_quantity is None,
                "BROKER_MISSING": key.broker_quantity is None,
                "DIFF": key.diff,
            }
            rows.append(
                key.but(
                    status=next(
                        (
                            status
                            for status, condition in status_conditions.items()
                            if condition
                        ),
                        "MATCH",
                    )
                )
            )
        return rows

    @cached_property
    def financed_swaps(self):
        swaps = [
            row
            for row in self.consolidate_holdings
            if row.on_swap in ("SWAP", "SWAP_FF")
        ]
        return [row for row in swaps if row.src != "BBG" and row.side in SIGN_BY_SIDE]

    @cached_property
    def financing_cost_rollup(self):
        priced_swaps = [
            row
            for row in self.financed_swaps
            if None not in (row.ref_spread, row.net_notional_usd)
        ]
        rows = []
        for depth, group_columns in enumerate(
            ("", "prime", "prime fund", "prime fund side")
        ):
            for key, group in group_by_columns(
                priced_swaps, f"report_date {group_columns}"
            ):
                gross_notional = sum(abs(row.net_notional_usd) for row in group)
                annual_cost = sum(
                    abs(row.net_notional_usd) * abs(row.ref_spread) for row in group
                )
                key.update(depth=depth, position_count=len(group))
                rows.append(
                    key.but(
                        gross_usd=gross_notional,
                        yearly_cost_usd=annual_cost,
                        mean_spread=over(annual_cost, gross_notional),
                    )
                )
        return rows

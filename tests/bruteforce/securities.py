"""Brute-force reference implementation of identifier resolution, using in-memory dictionaries."""

from collections import defaultdict
from functools import cached_property

from tests.bruteforce.basics import (
    Record,
    Tables,
    group_by_columns,
    first,
    index_first_by_key,
    remove_substring,
)
from tests.bruteforce.reports import NULL_MARKERS, clean_cell

EXCHANGES_BY_COUNTRY = {
    "JP": "JT JM JS JF JI JJ JE JW JU",
    "IN": "IS IB",
    "AU": "AT AH",
    "KS": "KP KQ",
    "CH": "CG CS",
}
EMPTY_RECORD = Record()


def get_composite_exchange(exchange):
    return next(
        (
            country
            for country, codes in EXCHANGES_BY_COUNTRY.items()
            if exchange in codes.split()
        ),
        exchange,
    )


def to_generic_ticker(ticker):
    return ticker.split("=")[0] + "= IS" if ticker and "=" in ticker else ticker


def strip_equity_suffix(ticker):
    return ticker and ticker.removesuffix(" Equity")


def clean_ticker(text):
    words = [word for word in (clean_cell(text) or "").split(" ") if word]
    if len(words) > 1 and words[-1].lower() == "equity":
        words.pop()
    if len(words) > 1 and "=" not in words[0] and words[1] != "Corp":
        words[1] = get_composite_exchange(words[1].upper())
    return " ".join(words[:2]) or None


class Securities(Tables):
    def lines(self, line_kind):
        return [
            row.but(ticker=strip_equity_suffix(row.bb_code_traded))
            for row in self.table("traded_lines")
            if row.line_kind == line_kind
        ]

    @cached_property
    def whole_master(self):
        return [
            Record({k: v for k, v in row.items() if v not in NULL_MARKERS})
            for row in self.table("security_master")
        ]

    @cached_property
    def master(self):
        rows = [row for row in self.whole_master if row.change_date is None]
        for column in ("bb_code", "sedol"):
            first_by_key = index_first_by_key(rows, lambda row: row.get(column))
            rows = [
                row for row in rows if first_by_key.get(row.get(column), row) is row
            ]
        return rows

    @cached_property
    def aliases(self):
        aliases = []
        for row in self.master:
            suffixes = ("_long", "_short", "_long_alt", "_short_alt")
            pairs = [
                (row.bb_code, row.sedol_hist_0),
                *(row.key(f"bb_code{suffix} sedol{suffix}") for suffix in suffixes),
            ]
            if row.country_exchange == "IN" and row.bb_code_short:
                pairs.append((row.bb_code_short, row.sedol_hist_0))
            for priority, (ticker, sedol) in enumerate(pairs, 1):
                primary_ticker = to_generic_ticker(
                    remove_substring(
                        ticker if priority == 6 else row.bb_code, " Equity"
                    )
                )
                alias = row.but(
                    priority=priority,
                    bb_code=remove_substring(ticker, " Equity"),
                    sedol=sedol,
                    z_bb_code=primary_ticker,
                )
                if ticker or sedol:
                    aliases.append(alias)
        return sorted(aliases, key=lambda alias: alias.priority)

    @cached_property
    def tickers(self):
        """Map each (identifier type, identifier) pair to its ticker."""
        candidates = [
            ("OVERRIDE", row.match_text, row.bb_code)
            for row in self.reference("id_override")
        ]
        for line in self.lines("listing"):
            ric = line.ric
            for marker, ric_suffix in (("-R TB", "_n.BK"), ("/F TB", "_f.BK")):
                if ".BK" in (line.ric or "") and marker in (line.ticker or ""):
                    ric = line.ric.split(".BK")[0] + ric_suffix
            candidates += [
                (*pair, line.ticker)
                for pair in (
                    ("RIC", ric),
                    ("ISIN", line.isin),
                    ("SEDOL", line.sedol_traded),
                )
            ]
        return {
            (id_type, security_id): ticker
            for id_type, security_id, ticker in reversed(candidates)
            if None not in (security_id, ticker)
        }

    def ticker(self, security_id, *id_types):
        return first(
            *(self.tickers.get((id_type, security_id)) for id_type in id_types)
        )

    @cached_property
    def order_identifiers(self):
        cleaned = []
        for key, _ in group_by_columns(
            self.table("blotter_snapshots"), "emsx_ticker emsx_sedol emsx_isin"
        ):
            sedol = clean_cell(key.emsx_sedol)
            sedol = (
                sedol[:6] if sedol and len(sedol) == 7 and "_" not in sedol else sedol
            )
            cleaned.append(
                key.but(
                    bb_code=clean_ticker(key.emsx_ticker),
                    sedol=sedol,
                    isin=clean_cell(key.emsx_isin),
                )
            )
        return cleaned

    @cached_property
    def complete_identifiers(self):
        rows = [
            row.but(z_bb_code=to_generic_ticker(row.bb_code))
            for row in self.order_identifiers
        ]
        for target in ("bb_code", "sedol", "isin", "fs_id_r", "z_bb_code"):
            for join_key in ("bb_code", "sedol", "isin", "z_bb_code"):
                index = index_first_by_key(
                    [a for a in self.aliases if a.get(target) and a.sedol],
                    lambda alias: alias.get(join_key),
                )
                for row in rows:
                    row[target] = first(
                        row.get(target),
                        index.get(row[join_key], EMPTY_RECORD).get(target),
                    )
        master_by_fs_id = index_first_by_key(
            [row for row in self.master if row.sedol_hist_0], lambda row: row.fs_id_r
        )
        rows = [row.but(fs_id_r=first(row.fs_id_r, row.sedol)) for row in rows]
        return [
            row.but(
                z_sedol=first(
                    master_by_fs_id.get(row.fs_id_r, EMPTY_RECORD).sedol_hist_0,
                    row.sedol,
                )
            )
            for row in rows
        ]

    def resolved(self, rows):
        aliases = [
            alias.but(bb_code=to_generic_ticker(alias.bb_code))
            for alias in self.aliases
            if alias.priority <= 5
        ]
        by_sedol = index_first_by_key(aliases, lambda a: a.sedol)
        by_ticker = index_first_by_key(aliases, lambda a: a.bb_code)
        by_isin = index_first_by_key(self.master, lambda row: row.isin)
        bb_codes = {alias.key("master_id priority"): alias.bb_code for alias in aliases}
        for row in rows:
            ticker, sedol = to_generic_ticker(row.bb_code), row.sedol
            if ticker and "=" not in ticker:
                *root, exchange = ticker.split(" ")
                ticker = " ".join([*root, get_composite_exchange(exchange)])
            if sedol and not any(
                marker in sedol for marker in ("_CASH_", "_FRWD_", "_SWAP_")
            ):
                sedol = sedol[:6]
            sedol_match = by_sedol.get(sedol, EMPTY_RECORD)
            isin_match = by_isin.get(row.isin, EMPTY_RECORD)
            primary_sedol = first(
                sedol_match.sedol_hist_0,
                sedol,
                by_ticker.get(ticker, EMPTY_RECORD).sedol_hist_0,
            )
            yield row.but(
                z_sedol=first(primary_sedol, isin_match.sedol_hist_0),
                z_bb_code=first(
                    by_sedol.get(primary_sedol, EMPTY_RECORD).bb_code,
                    ticker,
                    bb_codes.get((isin_match.master_id, 1)),
                ),
                z_bb_code_long=first(
                    ticker, sedol_match.bb_code, bb_codes.get((isin_match.master_id, 2))
                ),
                z_bb_code_short=first(
                    ticker, sedol_match.bb_code, bb_codes.get((isin_match.master_id, 3))
                ),
            )

    @cached_property
    def security_lineage(self):
        listings = [
            line.but(bb_code=line.bb_code_traded, sedol=line.sedol_traded)
            for line in self.lines("listing")
        ]
        neighbours = defaultdict(set)
        for row in self.whole_master + listings + self.order_identifiers:
            identifiers = {
                "TICKER": strip_equity_suffix(row.bb_code),
                "SEDOL": row.sedol,
                "ISIN": row.isin,
            }
            nodes = {
                f"{id_type}:{value}"
                for id_type, value in identifiers.items()
                if value and value not in NULL_MARKERS
            }
            for node in nodes:
                neighbours[node] |= nodes
        rows = []
        for start in sorted(neighbours):
            component, stack = [], [start]
            while stack:
                if (node := stack.pop()) in neighbours:
                    component.append(node.split(":", 1))
                    stack += neighbours.pop(node)
            rows += [
                Record(
                    id_type=id_type,
                    security_id=value,
                    group_id=start,
                    group_size=len(component),
                )
                for id_type, value in component
            ]
        return rows

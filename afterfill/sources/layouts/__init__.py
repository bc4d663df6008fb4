"""Registry of declarative report layouts. To support a new report, add a ``Layout`` to one of the layout lists."""

from collections.abc import Iterable

from afterfill.sources.layouts.cash import CASH_LAYOUTS
from afterfill.sources.layouts.model import ContainerFormat, Layout
from afterfill.sources.layouts.month_end import MONTH_END_LAYOUTS
from afterfill.sources.layouts.positions import POSITION_LAYOUTS
from afterfill.sources.layouts.rates import RATE_LAYOUTS

LAYOUTS = {
    layout.name: layout
    for layout in (*POSITION_LAYOUTS, *RATE_LAYOUTS, *CASH_LAYOUTS, *MONTH_END_LAYOUTS)
}

NUMBER_FIELDS = frozenset(
    """quantity amount balance net financing mtm adjustment close_price net_price_local net_price_usd
    net_notional_local net_notional_usd fx_rate inverse_fx rate spread long_spread short_spread borrow
    accrued_interest_usd accrued_div_usd div_pct""".split()
)
DATE_FIELDS = frozenset(("trade_date", "settle_date", "value_date", "maturity"))


def get_layout_kinds(layouts: Iterable[Layout]) -> tuple[str, ...]:
    return tuple(dict.fromkeys(layout.kind for layout in layouts))


def get_layouts_for_kinds(kinds: Iterable[str]) -> list[Layout]:
    requested_kinds = set(kinds)
    unknown_kinds = requested_kinds.difference(ALL_KINDS)
    if unknown_kinds:
        raise ValueError(f"no layout for {sorted(unknown_kinds)}")
    return [layout for layout in LAYOUTS.values() if layout.kind in requested_kinds]


ALL_KINDS = get_layout_kinds(LAYOUTS.values())
TABULAR_KINDS = get_layout_kinds(
    layout
    for layout in LAYOUTS.values()
    if not layout.free_form and layout.container is not ContainerFormat.ZIP
)

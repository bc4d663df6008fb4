"""Fund, broker and date filters for a job run."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from afterfill.functions.sql import literal, is_in


@dataclass(frozen=True)
class Scope:
    """Filters for a run. Date bounds are inclusive, and an unset filter matches everything."""

    funds: tuple[str, ...] | None = None
    brokers: tuple[str, ...] | None = None
    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")

    @property
    def days(self) -> list[date]:
        """All dates from ``start`` to ``end``, or an empty list if either bound is unset."""
        if not (self.start and self.end):
            return []
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]

    def among(self, dates: Iterable[date]) -> list[date]:
        """Filter ``dates`` to those within the date range."""
        return [day for day in dates if (self.start or day) <= day <= (self.end or day)]

    def forbid(self, *filter_names: str, because: str) -> None:
        """Raise ``ValueError`` if any of the named filters is set, so unsupported filters are not silently ignored."""
        for filter_name in filter_names:
            if getattr(self, filter_name) is not None:
                raise ValueError(
                    f"this job cannot be limited by {filter_name}: {because}"
                )

    def restrict(self, df: DataFrame, **columns: str | None) -> DataFrame:
        """Filter ``df`` to the rows in scope. See ``covers`` for the column arguments."""
        condition = self.covers(**columns)
        return df if condition == "true" else df.filter(condition)

    def covers(
        self,
        *,
        fund: str | None = None,
        broker: str | None = None,
        day: str | None = None,
    ) -> str:
        """Build the scope's SQL filter on the named columns, using simple conditions to allow predicate pushdown."""
        conditions = []
        if fund and self.funds is not None:
            conditions.append(is_in(fund, self.funds))
        if broker and self.brokers is not None:
            conditions.append(is_in(broker, self.brokers))
        if day and self.start:
            conditions.append(f"{day} >= {literal(self.start)}")
        if day and self.end:
            conditions.append(f"{day} <= {literal(self.end)}")
        return " AND ".join(conditions) or "true"


FULL_SCOPE = Scope()

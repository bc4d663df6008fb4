"""The base class for plans and the ``step`` decorator."""

from collections.abc import Callable
from functools import partial
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame

from afterfill.operators.securities.lines import build_ticker_candidates
from afterfill.operators.securities.master import get_current_master
from afterfill.scope import FULL_SCOPE, Scope
from afterfill.sources.archive import scan_archive
from afterfill.sources.inputs import Inputs
from afterfill.workspace import run_concurrently, materialize


def step(build: Callable[["Plan"], DataFrame]) -> property:
    """Turn a method into a plan step: a lazy, thread-safe property that is built once per plan."""
    return property(lambda plan: plan._step(build), doc=build.__doc__)


class Plan:
    """A set of lazily built DataFrame steps that read ``inputs``, restricted to ``scope``."""

    # Steps that are always checkpointed, because they have multiple consumers wherever they are used.
    always_shared: tuple[str, ...] = ("master",)

    def __init__(self, inputs: Inputs, scope: Scope = FULL_SCOPE):
        self.inputs = inputs
        self.scope = scope
        self._shared = set(self.always_shared)
        self._built: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = {}

    def sharing(self, *step_names: str) -> Self:
        """Mark steps to be checkpointed when built, so that multiple consumers do not recompute them."""
        self._check_names(*step_names)
        self._shared.update(step_names)
        return self

    def given(self, **precomputed_steps: DataFrame) -> Self:
        """Use precomputed DataFrames for the named steps instead of building them."""
        self._check_names(*precomputed_steps)
        self._built.update(precomputed_steps)
        return self

    def prepare(self, *step_names: str) -> None:
        """Build steps concurrently, so that their checkpoints do not block one another."""
        run_concurrently(
            self.inputs.spark, *(partial(getattr, self, name) for name in step_names)
        )

    @property
    def accounts(self) -> DataFrame:
        return self.inputs.table("fund_accounts")

    @property
    def lines(self) -> DataFrame:
        return self.inputs.table("traded_lines")

    @property
    def ref_data(self) -> DataFrame:
        return self.inputs.table("ref_data")

    @step
    def archive(self) -> DataFrame:
        return scan_archive(self.inputs.table("report_files"), self.scope)

    @step
    def offers(self) -> DataFrame:
        return build_ticker_candidates(self.lines, self.ref_data)

    @step
    def master(self) -> DataFrame:
        return get_current_master(self.inputs.table("security_master"))

    def _step(self, build: Callable[["Plan"], DataFrame]) -> DataFrame:
        name = build.__name__
        with self._locks.setdefault(name, Lock()):
            if name not in self._built:
                self._built[name] = (
                    materialize(build(self)) if name in self._shared else build(self)
                )
        return self._built[name]

    def _check_names(self, *step_names: str) -> None:
        unknown_steps = [name for name in step_names if not hasattr(type(self), name)]
        if unknown_steps:
            raise ValueError(f"{type(self).__name__} has no steps {unknown_steps}")

"""Aggregates whose partial results can be merged exactly.

Each generates Spark SQL. ``over`` is a window clause, or empty inside a ``GROUP BY``.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from tidegate.functions.literals import record


@dataclass(frozen=True)
class Aggregate(ABC):
    """An aggregate of the SQL expression ``value`` that ignores nulls."""

    value: str

    @abstractmethod
    def of_rows(self, over: str = "") -> str:
        """Return SQL that aggregates the input rows."""

    @abstractmethod
    def merge(self, left: str, right: str) -> str:
        """Return SQL that merges two partial aggregates."""

    def of_parts(self, partial: str, over: str) -> str:
        """Return SQL that merges the preceding partial aggregates in the column ``partial``."""
        return type(self)(partial).of_rows(over)


class Sum(Aggregate):
    """The sum, or 0 for empty input."""

    def of_rows(self, over: str = "") -> str:
        return f"coalesce(sum({self.value}) {over}, 0)"

    def merge(self, left: str, right: str) -> str:
        return f"({left} + {right})"


class Max(Aggregate):
    """The maximum. For structs whose first field is a timestamp, this is the latest one."""

    def of_rows(self, over: str = "") -> str:
        return f"max({self.value}) {over}"

    def merge(self, left: str, right: str) -> str:
        return f"greatest({left}, {right})"


class Min(Aggregate):
    """The minimum."""

    def of_rows(self, over: str = "") -> str:
        return f"min({self.value}) {over}"

    def merge(self, left: str, right: str) -> str:
        return f"least({left}, {right})"


class Moments(Aggregate):
    """A struct of count ``n``, ``total``, sum of squared deviations ``m2``, ``low`` and ``high``.

    Partial aggregates are merged with the pairwise update of Chan, Golub and LeVeque (1979). Unlike
    a sum of squares, it is numerically stable when large amounts differ only slightly.
    """

    def of_rows(self, over: str = "") -> str:
        count = f"count({self.value}) {over}"
        return record(
            n=count,
            total=f"coalesce(sum({self.value}) {over}, 0D)",
            m2=f"coalesce(var_pop({self.value}) {over} * {count}, 0D)",
            low=f"min({self.value}) {over}",
            high=f"max({self.value}) {over}",
        )

    def merge(self, left: str, right: str) -> str:
        return record(
            n=f"{left}.n + {right}.n",
            total=f"{left}.total + {right}.total",
            m2=f"{left}.m2 + {self._added_m2(f'{left}.n', f'{left}.total', right)}",
            low=f"least({left}.low, {right}.low)",
            high=f"greatest({left}.high, {right}.high)",
        )

    def of_parts(self, partial: str, over: str) -> str:
        n, total = (Sum(f"{partial}.{name}").of_rows(over) for name in ("n", "total"))
        return record(
            n=n,
            total=total,
            m2=Sum(self._added_m2(n, total, partial)).of_rows(over),
            low=f"min({partial}.low) {over}",
            high=f"max({partial}.high) {over}",
        )

    @staticmethod
    def _added_m2(n: str, total: str, partial: str) -> str:
        """Return SQL for the ``m2`` that ``partial`` adds to ``n`` values summing to ``total``."""
        mean_delta = f"{total} / {n} - {partial}.total / {partial}.n"
        correction = f"pow({mean_delta}, 2) * {n} * {partial}.n / ({n} + {partial}.n)"
        return f"{partial}.m2 + IF({n} > 0 AND {partial}.n > 0, {correction}, 0D)"

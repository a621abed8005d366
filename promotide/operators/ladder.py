"""Hierarchical fallback for statistics at several levels, from most to least specific."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class FallbackHierarchy:
    """Builds SQL expressions that resolve a fallback hierarchy stored in a wide row.

    ``levels`` holds one mapping of statistic to column name per level, in priority order. A level may
    omit a statistic. Levels are numbered from 1.
    """

    levels: Sequence[Mapping[str, str]]

    def value(self, statistic: str) -> str:
        """Return SQL for the first non-null value of the statistic across levels."""
        return f"coalesce({', '.join(self._columns(statistic))})"

    def level(self, statistic: str) -> str:
        """Return SQL for the number of the level that supplies ``value``, or 0 if none does."""
        level_numbers = [str(number) for number in range(1, len(self.levels) + 1)]
        return self._choose(statistic, level_numbers, otherwise="0")

    def companion(self, statistic: str, other_statistic: str) -> str:
        """Return SQL for ``other_statistic``, even if null, at the level that supplies ``statistic``."""
        return self._choose(statistic, self._columns(other_statistic), otherwise="NULL")

    def as_list(self, statistic: str) -> str:
        """Return SQL for an array of the statistic's values in level order."""
        return f"array({', '.join(self._columns(statistic))})"

    def as_rows(self, statistics: Sequence[str], level_col: str) -> str:
        """Return a ``stack`` expression that unpivots to one row per level, with its number and statistics."""
        stack_args = [
            arg
            for number, level in enumerate(self.levels, start=1)
            for arg in (
                str(number),
                *(level.get(statistic, "NULL") for statistic in statistics),
            )
        ]
        return f"stack({len(self.levels)}, {', '.join(stack_args)}) AS ({level_col}, {', '.join(statistics)})"

    def _columns(self, statistic: str) -> list[str]:
        if not any(statistic in level for level in self.levels):
            raise KeyError(f"No level has the statistic {statistic!r}")
        return [level.get(statistic, "NULL") for level in self.levels]

    def _choose(
        self, statistic: str, result_exprs: Sequence[str], otherwise: str
    ) -> str:
        when_clauses = " ".join(
            f"WHEN {column} IS NOT NULL THEN {result_expr}"
            for column, result_expr in zip(
                self._columns(statistic), result_exprs, strict=True
            )
        )
        return f"CASE {when_clauses} ELSE {otherwise} END"

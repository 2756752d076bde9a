"""The labelling rule: whether the close reaches a target price within a given horizon."""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec


@dataclass(frozen=True)
class RiseRule:
    """A rise is a close of at least ``factor`` times the base price within the forward window.

    Offsets are relative to the bar that provides the base price. The window skips the next
    ``skipped_bars`` bars to allow for trade entry, then spans ``horizon`` bars.
    """

    factor: float = 1.1
    skipped_bars: int = 1
    horizon: int = 10

    def __post_init__(self) -> None:
        if self.factor <= 0 or self.skipped_bars < 0 or self.horizon < 1:
            raise ValueError(
                f"{self} needs factor > 0, skipped_bars >= 0 and horizon >= 1"
            )

    @property
    def first_bar(self) -> int:
        return self.skipped_bars + 1

    @property
    def last_bar(self) -> int:
        return self.skipped_bars + self.horizon

    def target(self, base_price: Column) -> Column:
        """Return the target price as an unrounded double.

        Due to floating-point error, a close of 11 hits the default target for a base price of 10,
        but 110 misses it for 100.
        """
        return base_price * float(self.factor)

    def frame(self, window_spec: WindowSpec) -> WindowSpec:
        """Apply the forward window's row bounds to an ordered window spec."""
        return window_spec.rowsBetween(self.first_bar, self.last_bar)


TEN_PERCENT_RULE = RiseRule()

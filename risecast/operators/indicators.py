"""Recompute the vendor's four indicators from closing prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risecast.functions.bar_lists import scan_array
from risecast.functions.numbers import is_finite
from risecast.schemas import INDICATOR_COLUMNS

# Standard MACD spans: fast and slow EMAs of the close, and a signal EMA of their difference.
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9
STATE_FIELDS = ("close", "chg", "fast", "slow", "dea")


def rebuild_indicators(bars: DataFrame) -> DataFrame:
    """Recompute each bar's indicators and count how many missing values they could fill.

    Bars without a finite close are skipped and get nulls. Each EMA depends on all earlier
    closes, so a code's history is folded in order, as one array with an element per trading day.
    """
    initial_state = F.struct(
        *[F.lit(None).cast("double").alias(name) for name in STATE_FIELDS]
    )
    history = F.sort_array(
        F.collect_list(F.struct("time", "close", *INDICATOR_COLUMNS))
    )
    states = scan_array(F.col("bar.close"), initial_state, _update_state).alias("state")
    df = bars.groupBy("code").agg(history.alias("bar"))
    df = df.select("code", F.inline(F.arrays_zip("bar", states)))

    dif = F.col("state.fast") - F.col("state.slow")
    dea = F.col("state.dea")
    values = {
        "chg": F.col("state.chg"),
        "macd": 2 * (dif - dea),
        "dif": dif,
        "dea": dea,
    }
    rebuilt = {
        name: F.when(is_finite(F.col("bar.close")), value)
        for name, value in values.items()
    }
    fillable_flags = [
        _has_value(rebuilt[name]) & ~_has_value(F.col("bar")[name])
        for name in INDICATOR_COLUMNS
    ]
    return df.select(
        "code",
        "bar.time",
        *[value.alias(name) for name, value in rebuilt.items()],
        sum(flag.cast("int") for flag in fillable_flags).alias("fillable"),
    )


def _update_state(before: Column, close: Column) -> Column:
    fast = _update_ema(before["fast"], close, FAST_SPAN)
    slow = _update_ema(before["slow"], close, SLOW_SPAN)
    dea = _update_ema(before["dea"], fast - slow, SIGNAL_SPAN)
    values = (close, close - before["close"], fast, slow, dea)
    new_state = F.struct(
        *[value.alias(name) for value, name in zip(values, STATE_FIELDS)]
    )
    return F.when(is_finite(close), new_state).otherwise(before)


def _update_ema(ema: Column, value: Column, span: int) -> Column:
    return F.coalesce(ema + (value - ema) * 2 / (span + 1), value)


def _has_value(value: Column) -> Column:
    return F.coalesce(is_finite(value), F.lit(False))

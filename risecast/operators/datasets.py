"""Training and scoring rows: three consecutive bars as ``first``, ``second`` and ``third``.

The operators expect one bar per code and ``order_by`` value. A code with a null price in any bar
is excluded entirely, as its history is unreliable. Any other invalid bar drops only the rows that
contain it. ``find_rejects`` reports everything that is dropped.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risecast.functions.bar_lists import (
    VERSIONED_BAR_FIELDS,
    last_elements,
    merge_bar_lists,
    versioned_bar,
)
from risecast.functions.dates import utc_date
from risecast.functions.evaluation import bind
from risecast.functions.features import (
    NON_FINITE_FEATURE,
    NULL_FEATURE,
    bar_features,
    invalid_feature_reason,
    flat_features,
    has_null_price,
)
from risecast.functions.keys import row_index
from risecast.functions.numbers import nan_to_null, reaches_target
from risecast.operators.bars import (
    deduplicate_series,
    position,
    recency,
    series_window,
    full_series_window,
)
from risecast.operators.groups import top_n_per_key
from risecast.operators.labels import BARS_BEFORE_BASE, is_labelled, with_labels
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.schemas import BAR_FEATURES, BAR_SLOTS, double_fields_ddl

BARS_PER_ROW = len(BAR_SLOTS)
# Element type of a code's ``latest`` array. ``features`` is null for a bar that cannot be scored.
LATEST_BAR_TYPE = f"struct<{VERSIONED_BAR_FIELDS}, close double, features struct<{double_fields_ddl(BAR_FEATURES)}>>"
# Sliding window output columns, describing the bar, the row ending at it, and its forward frame.
WINDOWED_COLUMNS = (
    *("code", "pos", "time", "close", "lacks_price", "is_spoiled", "is_last"),
    *(*BAR_SLOTS, "row_defect"),
    *("frame_bars", "frame_end", "label"),
)


def training_rows(
    bars: DataFrame, rule: RiseRule = TEN_PERCENT_RULE, order_by: str = "time"
) -> DataFrame:
    """Build one labelled row for every three consecutive bars followed by a forward frame."""
    return training_rows_from_windows(build_sliding_windows(bars, rule, order_by))


def build_dated_training_rows(
    bars: DataFrame, rule: RiseRule = TEN_PERCENT_RULE, order_by: str = "time"
) -> DataFrame:
    """Build training rows with the third bar's ``time`` and ``frame_end`` (null if incomplete)."""
    return _dated_training_rows_from_windows(
        build_sliding_windows(bars, rule, order_by)
    )


def training_rows_from_windows(windows: DataFrame) -> DataFrame:
    """Build training rows from precomputed sliding windows."""
    return _dated_training_rows_from_windows(windows).drop("time", "frame_end")


def scoring_rows_from_windows(
    windows: DataFrame, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Build scoring rows from precomputed sliding windows."""
    last_windows = windows.filter(
        F.col("is_last") & (F.col("pos") >= BARS_BEFORE_BASE) & _is_valid()
    )
    index = row_index(F.col("pos"), F.col("code")).alias("index")
    return last_windows.select(
        index, "code", *BAR_SLOTS, *_bid_and_target(F.col("close"), rule)
    )


def build_historical_scoring_rows(
    bars: DataFrame, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Build a scoring row for every three consecutive valid bars, even if others are invalid."""
    windows = (
        _with_valid_features(bars)
        .withColumns(_lagged_features("time"))
        .dropna(subset=BAR_SLOTS)
    )
    return windows.select(
        "code", "time", *BAR_SLOTS, *_bid_and_target(F.col("close"), rule)
    )


def scoring_rows(
    bars: DataFrame, rule: RiseRule = TEN_PERCENT_RULE, order_by: str = "time"
) -> DataFrame:
    """Build one scoring row per code from its latest three bars, with bid and target prices."""
    tails = _numbered_tails(bars) if order_by == "pos" else _series_tails(bars)
    latest = _collect_latest_bars(tails, F.struct("pos", "close", "features"))
    index = row_index(F.element_at("latest", -1)["pos"], F.col("code")).alias("index")
    return scoring_rows_from_latest(latest, index, "code", rule=rule)


def collect_latest_versioned_bars(bars: DataFrame) -> DataFrame:
    """Collect each code's last three bars into ``latest``, versioned for incremental merges."""
    tails = bars.withColumn("recency", recency()).filter(
        F.col("recency") <= BARS_PER_ROW
    )
    return _collect_latest_bars(tails, versioned_bar("close", "features"))


def scoring_rows_from_latest(
    df: DataFrame, *id_cols: Column | str, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Build scoring rows from ``latest`` arrays. Missing or invalid bars are never imputed."""
    bars = [F.get("latest", i) for i in range(BARS_PER_ROW)]
    slots = [bar["features"].alias(slot) for bar, slot in zip(bars, BAR_SLOTS)]
    return df.select(
        *id_cols, *slots, *_bid_and_target(bars[-1]["close"], rule)
    ).dropna(subset=BAR_SLOTS)


def build_month_end_scoring_rows(
    deliveries: DataFrame, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Build each code's point-in-time scoring row at the end of every month in which it traded.

    A delivery is assigned to the month in which it became available. Each month is aggregated to
    its new bar count and latest three bars, and these summaries are folded in order, which avoids
    duplicating deliveries across later months.
    """

    def accumulate_month(acc: Column, month: Column) -> Column:
        previous = F.element_at(acc, -1)
        latest = last_elements(
            merge_bar_lists(previous["latest"], month["latest"]), BARS_PER_ROW
        )
        state = F.struct(
            month["as_of"].alias("as_of"),
            (previous["bars"] + month["bars"]).alias("bars"),
            latest.alias("latest"),
        )
        return F.concat(acc, F.array(state))

    months = F.sort_array(F.collect_list(F.struct("as_of", "bars", "latest")))
    first_month = F.slice("months", 1, 1)
    later_months = F.slice("months", 2, F.size("months"))
    snapshots = (
        _aggregate_monthly_deliveries(deliveries)
        .groupBy("code")
        .agg(months.alias("months"))
        .select(
            "code", F.inline(F.aggregate(later_months, first_month, accumulate_month))
        )
        .filter(F.last_day(F.element_at("latest", -1)["time"]) == F.col("as_of"))
    )
    index = row_index(F.col("bars") - 1, F.col("code")).alias("index")
    return scoring_rows_from_latest(snapshots, "code", "as_of", index, rule=rule)


def find_rejects(
    bars: DataFrame, rule: RiseRule = TEN_PERCENT_RULE, order_by: str = "time"
) -> DataFrame:
    """Return the codes and dataset rows rejected for invalid or too few bars, with the reason."""
    return rejects_from_windows(build_sliding_windows(bars, rule, order_by))


def rejects_from_windows(windows: DataFrame) -> DataFrame:
    """Find rejected codes, training rows and scoring rows in precomputed sliding windows."""
    pos, defect = F.col("pos"), F.col("row_defect")
    is_valid_code = ~F.col("is_spoiled")
    is_full_window = pos >= BARS_BEFORE_BASE

    def build_reject(
        condition: Column, kind: str, reject_pos: Column, reason: Column
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            reject_pos.alias("pos"),
            F.when(condition, reason).alias("reason"),
        )

    rejects = F.array(
        build_reject(F.col("lacks_price"), "code", pos, F.lit("null_price")),
        build_reject(
            is_valid_code & F.col("is_last") & ~is_full_window,
            "code",
            pos,
            F.lit("too_short"),
        ),
        build_reject(
            is_valid_code & is_labelled(), "training", pos - BARS_BEFORE_BASE, defect
        ),
        build_reject(
            is_valid_code & F.col("is_last") & is_full_window, "scoring", pos, defect
        ),
    )
    candidates = windows.filter(
        F.col("lacks_price") | F.col("is_last") | defect.isNotNull()
    )
    return candidates.select("code", F.inline(rejects)).filter(
        F.col("reason").isNotNull()
    )


def flatten(df: DataFrame) -> DataFrame:
    """Replace the ``first``, ``second`` and ``third`` structs with 24 flat feature columns."""
    columns = df.columns
    start = columns.index(BAR_SLOTS[0])
    other_cols = [name for name in columns if name not in BAR_SLOTS]
    return df.select(*other_cols[:start], *flat_features(), *other_cols[start:])


def union_datasets(**datasets: DataFrame) -> DataFrame:
    """Union datasets, tagging each with its name in ``kind``. Missing columns become null."""
    tagged = [
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in datasets.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def build_sliding_windows(
    bars: DataFrame, rule: RiseRule = TEN_PERCENT_RULE, order_by: str = "time"
) -> DataFrame:
    """Build the three-bar window ending at each bar, with one shuffle, one sort and one pass."""
    code_window = series_window(order_by)
    trailing_window = code_window.rowsBetween(-BARS_BEFORE_BASE, 0)
    windows = with_labels(
        _with_features(bars),
        rule,
        order_by,
        is_spoiled=F.bool_or("lacks_price").over(full_series_window(order_by)),
        is_last=F.lead(order_by).over(code_window).isNull(),
        frame_end=F.lead("time", rule.last_bar).over(code_window),
        # Null if all bars are valid, true if any has a null feature, false for other defects.
        has_null_feature=F.max(F.col("defect") == NULL_FEATURE).over(trailing_window),
        **_lagged_features(order_by),
    )
    has_null = F.col("has_null_feature")
    row_defect = F.when(has_null, NULL_FEATURE).when(~has_null, NON_FINITE_FEATURE)
    return windows.withColumn("row_defect", row_defect).select(*WINDOWED_COLUMNS)


def sliding_windows_from_histories(
    histories: DataFrame, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Build sliding windows from one ordered ``bars`` array per ``code``, without a shuffle."""

    def max_forward_closes(closes: Column) -> Column:
        offsets = range(rule.first_bar, rule.last_bar + 1)
        return F.transform(
            closes,
            lambda _, pos: F.array_max(
                F.array(*[F.get(closes, pos + n) for n in offsets])
            ),
        )

    bars = F.col("bars")
    pos = F.col("pos")
    bar = F.col("row")[BAR_SLOTS[-1]]
    shifted = [
        F.concat(F.array_repeat(F.get(bars, -1), offset), bars) for offset in (2, 1, 0)
    ]
    aligned = F.arrays_zip(
        *[array.alias(slot) for array, slot in zip(shifted, BAR_SLOTS)],
        bind(F.transform(bars["close"], nan_to_null), max_forward_closes).alias(
            "best_close"
        ),
        F.slice(bars["time"], rule.last_bar + 1, F.size(bars)).alias("frame_end"),
    )
    exploded = histories.select(
        "code",
        F.size(bars).alias("length"),
        F.exists(bars, lambda x: has_null_price(x)).alias("is_spoiled"),
        F.slice(aligned, 1, F.size(bars)).alias("rows"),
    ).select("code", "length", "is_spoiled", F.posexplode("rows").alias("pos", "row"))
    derived_cols = {
        **{slot: bar_features(F.col("row")[slot]) for slot in BAR_SLOTS},
        "time": bar["time"],
        "close": bar["close"],
        "lacks_price": has_null_price(bar),
        "is_last": pos == F.col("length") - 1,
        "frame_bars": F.greatest(
            F.lit(0),
            F.least(F.col("length") - pos - rule.first_bar, F.lit(rule.horizon)),
        ),
        "frame_end": F.col("row.frame_end"),
        "label": reaches_target(
            F.col("row.best_close"), rule.target(bar["close"])
        ).cast("double"),
    }
    windows = exploded.withColumns(derived_cols).withColumn(
        "row_defect", invalid_feature_reason()
    )
    return windows.select(*WINDOWED_COLUMNS)


def _dated_training_rows_from_windows(windows: DataFrame) -> DataFrame:
    index = row_index(F.col("pos") - BARS_BEFORE_BASE, F.col("code")).alias("index")
    labelled = windows.filter(is_labelled() & _is_valid())
    return labelled.select(index, "code", *BAR_SLOTS, "label", "time", "frame_end")


def _is_valid() -> Column:
    return ~F.col("is_spoiled") & F.col("row_defect").isNull()


def _with_features(bars: DataFrame) -> DataFrame:
    defect = invalid_feature_reason([f"features.{name}" for name in BAR_FEATURES])
    enriched = bars.withColumns(
        {"features": bar_features(), "lacks_price": has_null_price()}
    )
    return enriched.withColumn("defect", defect)


def _with_valid_features(bars: DataFrame) -> DataFrame:
    is_valid_bar = F.col("defect").isNull() & ~F.col("lacks_price")
    return _with_features(bars).withColumn(
        "features", F.when(is_valid_bar, F.col("features"))
    )


def _lagged_features(order_by: str) -> dict[str, Column]:
    first, second = (
        F.lag("features", offset).over(series_window(order_by)) for offset in (2, 1)
    )
    return dict(zip(BAR_SLOTS, (first, second, F.col("features"))))


def _series_tails(bars: DataFrame) -> DataFrame:
    """Return the last three bars of each code with no null prices, adding ``pos`` in one pass."""
    is_valid_tail = (recency() <= BARS_PER_ROW) & ~F.bool_or(has_null_price()).over(
        full_series_window()
    )
    return bars.withColumns({"pos": position(), "is_kept": is_valid_tail}).filter(
        "is_kept"
    )


def _numbered_tails(bars: DataFrame) -> DataFrame:
    """Like ``_series_tails``, for bars that already have ``pos``. Only the tails are shuffled."""
    invalid_codes = bars.filter(has_null_price()).select("code").distinct()
    tails = top_n_per_key(bars, ["code"], [F.desc("pos")], BARS_PER_ROW, "recency")
    return tails.join(invalid_codes, "code", "left_anti")


def _collect_latest_bars(tails: DataFrame, element: Column) -> DataFrame:
    latest = F.sort_array(F.collect_list(element)).alias("latest")
    return _with_valid_features(tails).groupBy("code").agg(latest)


def _aggregate_monthly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count first-seen ``bars`` and collect the ``latest`` delivered bars per code and month."""
    as_of = F.last_day(F.greatest("time", utc_date(F.col("fetched_at"))))
    versions = deduplicate_series(
        deliveries.withColumn("as_of", as_of), slot=["time", "as_of"]
    )
    previous_time = F.lag("time").over(
        Window.partitionBy("code").orderBy("time", "as_of")
    )
    flagged = versions.withColumn("is_new", ~previous_time.eqNullSafe(F.col("time")))
    sorted_bars = F.sort_array(F.collect_list(versioned_bar("close", "features")))
    return (
        _with_valid_features(flagged)
        .groupBy("code", "as_of")
        .agg(
            F.count_if("is_new").alias("bars"),
            last_elements(sorted_bars, BARS_PER_ROW).alias("latest"),
        )
    )


def _bid_and_target(close: Column, rule: RiseRule) -> list[Column]:
    return [close.alias("bid"), rule.target(close).alias("target")]

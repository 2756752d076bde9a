"""Evaluate the outcome of each past score against its code's bars after the run date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risecast.functions.numbers import is_valid_price, nan_to_null, reaches_target
from risecast.operators.bars import keep_latest_versions, deduplicate_hot_codes
from risecast.operators.groups import top_n_per_key
from risecast.rules import TEN_PERCENT_RULE, RiseRule
from risecast.schemas import BAR_KEY, BAR_VERSION
from risecast.sources.scratch import materialize

# Salting spreads out codes with many indexes per run date. Most have one index and use one salt.
NUM_SALTS = 256


def with_later_bars(
    scores: DataFrame, deliveries: DataFrame, bar: Column, num_bars: int
) -> DataFrame:
    """Add ``later_bars``: a ``bar`` struct for the next ``num_bars`` bars after ``run_date``.

    Only the latest version of each bar is used. A range join would pair every score with every
    later bar. Instead, each distinct run date is inserted into its code's series, whose size is
    bounded by the calendar, and the next bars are looked up by position. Deliveries up to the
    earliest run date are filtered out at the scan. The first field of ``bar`` must be the time,
    and ``scores`` should be cheap to read three times.
    """
    salted = scores.withColumn("salt", F.pmod(F.xxhash64("index"), F.lit(NUM_SALTS)))
    runs = salted.select("code", F.col("run_date").alias("time"), "salt").distinct()
    earliest_run = F.lit(scores.agg(F.min("run_date")).first()[0])
    bars = deduplicate_hot_codes(deliveries.filter(F.col("time") > earliest_run))
    timeline = bars.select(*BAR_KEY, *BAR_VERSION, bar.alias("bar")).unionByName(
        runs, allowMissingColumns=True
    )
    # Bars have a null salt, so they sort before runs on the same day.
    sort_keys = ["time", "salt"]
    running_bar_count = (
        F.count("bar").over(Window.partitionBy("code").orderBy(*sort_keys)).cast("int")
    )
    run = F.when(
        F.isnull("bar"),
        F.struct(F.col("time").alias("run_date"), "salt", "bars_so_far"),
    )

    def with_next_bars(run_entry: Column) -> Column:
        next_bars = [
            F.get("bars", run_entry["bars_so_far"] + offset)
            for offset in range(num_bars)
        ]
        return run_entry.withField(
            "later_bars", F.filter(F.array(*next_bars), F.isnotnull)
        )

    bars_by_run = (
        keep_latest_versions(timeline, sort_keys, BAR_VERSION)
        .withColumn("bars_so_far", running_bar_count)
        .groupBy("code")
        .agg(
            F.sort_array(F.collect_list("bar")).alias("bars"),
            F.collect_list(run).alias("runs"),
        )
        .select("code", F.inline(F.transform("runs", with_next_bars)))
        .drop("bars_so_far")
    )
    return (
        salted.join(bars_by_run, ["code", "run_date", "salt"], "left")
        .withColumn("later_bars", F.coalesce("later_bars", F.array()))
        .drop("salt")
    )


def evaluate_outcomes(
    scores: DataFrame, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Add outcome columns by comparing each score's ``later_bars`` with its ``target``.

    ``status`` is 'hit', 'missed' or, while the frame is incomplete, 'open'. A position exits at
    the first hit, or at the frame's last bar after a miss.
    """
    closes = F.slice(F.col("later_bars.close"), rule.first_bar, rule.horizon)
    hits = F.transform(closes, lambda close: reaches_target(close, F.col("target")))
    first_hit_pos = F.nullif(F.array_position(hits, True), F.lit(0))
    evaluated = scores.withColumns(
        {
            "hit_bar": (first_hit_pos + rule.skipped_bars).cast("int"),
            "is_full": F.size("later_bars") >= rule.last_bar,
            "best_close": F.array_max(F.transform(closes, nan_to_null)),
        }
    )
    is_hit = F.col("hit_bar").isNotNull()
    exit_bar = F.get("later_bars", F.coalesce("hit_bar", F.lit(rule.last_bar)) - 1)
    return evaluated.withColumns(
        {
            "status": F.when(is_hit, "hit")
            .when(F.col("is_full"), "missed")
            .otherwise("open"),
            "hit_time": F.when(is_hit, exit_bar["time"]),
            "exit_time": exit_bar["time"],
            "exit_close": exit_bar["close"],
        }
    )


def with_outcomes(
    scores: DataFrame, deliveries: DataFrame, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Evaluate each score against the latest versions of the bars after its run date."""
    bar = F.struct("time", "close")
    materialized = materialize(scores.drop("probability"), "scores")
    return evaluate_outcomes(
        with_later_bars(materialized, deliveries, bar, rule.last_bar), rule
    )


def with_true_labels(
    scores: DataFrame, deliveries: DataFrame, rule: RiseRule = TEN_PERCENT_RULE
) -> DataFrame:
    """Return the scores with a complete frame, adding the ground-truth ``label``.

    Early hits in incomplete frames are also excluded, as they would inflate recent runs' metrics.
    """
    outcomes = with_outcomes(scores, deliveries, rule).filter("is_full")
    return outcomes.withColumn("label", F.col("hit_bar").isNotNull().cast("double"))


def actionable_signals(outcomes: DataFrame) -> DataFrame:
    """Select the signals to trade, allowing one open position at a time per model and code.

    Each selection depends on the previous one, so this requires a fold. Only the first signal
    of each day is eligible, which bounds the fold's input to one element per day.
    """
    position_keys = ["model", "code"]
    with_code = outcomes.filter(F.col("code").isNotNull())
    daily = top_n_per_key(
        with_code, [*position_keys, "run_date"], ["index"], 1, "place"
    )
    signal = F.struct("run_date", "index", "bid", "status", "exit_time", "exit_close")
    grouped = daily.groupBy(*position_keys).agg(
        F.sort_array(F.collect_list(signal)).alias("signals")
    )

    def append_if_no_overlap(acc: Column, candidate: Column) -> Column:
        is_previous_closed = candidate["run_date"] >= F.element_at(acc, -1)["exit_time"]
        return F.when(is_previous_closed, F.concat(acc, F.array(candidate))).otherwise(
            acc
        )

    trades = F.aggregate("signals", F.slice("signals", 1, 1), append_if_no_overlap)
    return grouped.select(
        *position_keys, F.posexplode(trades).alias("earlier", "signal")
    ).select(*position_keys, (F.col("earlier") + 1).alias("turn"), "signal.*")


def trade_returns(trades: DataFrame) -> DataFrame:
    """Summarize the returns of ``actionable_signals`` per model and entry month, before costs.

    Hit rate alone does not show the size of losses. A return is computed only for closed trades
    with valid entry and exit prices.
    """
    bid = F.col("bid")
    exit_close = F.col("exit_close")
    status = F.col("status")
    gross_return = F.when(
        is_valid_price(bid) & is_valid_price(exit_close),
        F.try_divide(exit_close, bid) - 1,
    )
    return trades.groupBy(
        "model", F.trunc("run_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("trades"),
        F.count_if(status == "hit").alias("hits"),
        F.count_if(status == "open").alias("still_open"),
        F.count(gross_return).alias("priced"),
        F.count_if(gross_return < 0).alias("losses"),
        F.avg(gross_return).alias("mean_return"),
        F.min(gross_return).alias("worst_return"),
        F.avg(F.datediff("exit_time", "run_date")).alias("mean_days_held"),
    )

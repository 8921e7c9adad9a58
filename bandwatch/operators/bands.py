"""Alert rules as bands, and the range join of window means against them.

Rules arrive as seven text cells. They are reshaped once into bands
``(id, code, message, metric, lo, hi)``: a rule with any blank cell is dropped,
the code alone chooses the metric, and only that metric's two bounds are read as
numbers, so filler text in the unused bounds never disables a rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bandwatch.settings import CODE_METRICS, DEFAULT_SETTINGS, METRIC_MEANS, RULE_COLUMNS

# A decimal number with optional sign, fraction and exponent, white space around it allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _decimal(text: Column) -> Column:
    """Text to double when it is a plain decimal number, else null (no NaN, hex or type suffixes)."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def _metric_of(code: Column, code_metrics: Mapping[str, str]) -> Column:
    expr = None
    for c, metric in code_metrics.items():
        expr = F.when(code == F.lit(c), F.lit(metric)) if expr is None else expr.when(code == F.lit(c), F.lit(metric))
    return expr if expr is not None else F.lit(None).cast("string")


def _bound(metric: Column, side: str) -> Column:
    expr = None
    for m in METRIC_MEANS:
        b = _decimal(F.col(f"{m}_{side}"))
        expr = F.when(metric == F.lit(m), b) if expr is None else expr.when(metric == F.lit(m), b)
    return expr


def _no_blank_cell() -> Column:
    cond = None
    for c in RULE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def rule_bands(rules: DataFrame, code_metrics: Mapping[str, str] = CODE_METRICS) -> DataFrame:
    """Enabled rules as bands; repeated rule rows stay repeated.

    A band whose low bound is above its high bound is kept and simply matches nothing.
    """
    metric = _metric_of(F.col("code"), code_metrics)
    return (
        rules.where(_no_blank_cell())
        .select("id", "code", "message", metric.alias("metric"), *RULE_COLUMNS[1:5])
        .select("id", "code", "message", "metric", _bound(F.col("metric"), "min").alias("lo"), _bound(F.col("metric"), "max").alias("hi"))
        .where(F.col("metric").isNotNull() & F.col("lo").isNotNull() & F.col("hi").isNotNull())
    )


def rule_validation(rules: DataFrame, code_metrics: Mapping[str, str] = CODE_METRICS) -> DataFrame:
    """Every rule row with ``status``: the first of blank_cell, unknown_code, bad_bound,
    empty_band, duplicate that applies, else ok. One of a set of equal rows is not
    marked duplicate; rows marked duplicate still fire."""
    metric = _metric_of(F.col("code"), code_metrics)
    lo, hi = _bound(metric, "min"), _bound(metric, "max")
    same_rows = Window.partitionBy(*RULE_COLUMNS).orderBy(F.lit(1))
    return rules.select(
        *RULE_COLUMNS,
        F.when(~_no_blank_cell(), "blank_cell")
        .when(metric.isNull(), "unknown_code")
        .when(lo.isNull() | hi.isNull(), "bad_bound")
        .when(lo > hi, "empty_band")
        .when(F.row_number().over(same_rows) > 1, "duplicate")
        .otherwise("ok")
        .alias("status"),
    )


def bands_for_join(bands: DataFrame, max_broadcast_bands: int = DEFAULT_SETTINGS.max_broadcast_bands, cache: bool = False) -> DataFrame:
    """Broadcast the bands when the rule table is as small as rule files are.

    The count is checked first (a rule table is a short file, so the check costs
    one tiny scan). A table above the limit is not shipped to every task; the
    match then shuffles both sides on the metric instead. With ``cache`` the
    small table is kept in memory: a stream joins it in every micro-batch and
    would otherwise read and reshape the rule file each time.
    """
    if bands.isStreaming:
        return bands
    if cache:
        bands = bands.persist()
    return F.broadcast(bands) if bands.count() <= max_broadcast_bands else bands


def _metric_values(means: DataFrame, keep: list[str]) -> DataFrame:
    """Unpivot each window's means into one (metric, value) row per metric."""
    pairs = F.array(
        *[F.struct(F.lit(metric).alias("metric"), F.col(mean).alias("value")) for metric, mean in METRIC_MEANS.items()]
    )
    return means.select(*keep, F.explode(pairs).alias("mv")).select(*keep, "mv.metric", "mv.value")


def match_bands(
    means: DataFrame,
    bands: DataFrame,
    keep: list[str] | None = None,
    max_broadcast_bands: int = DEFAULT_SETTINGS.max_broadcast_bands,
) -> DataFrame:
    """Range join: one row per (window, band) whose metric mean m has lo <= m <= hi.

    Only windows with both means present take part (one missing metric silences
    the window). Both ends are closed and nothing is rounded. Each window is
    unpivoted into one row per metric and joined to the bands on the metric with
    the range as a post-filter, so the plan is a broadcast hash join rather than a
    nested loop. More than ``max_broadcast_bands`` bands are matched by cells of a
    grid instead. Columns: the ``keep`` columns of ``means`` (start, end, t_avg,
    h_avg by default), code, message.
    """
    keep = keep or ["start", "end", "t_avg", "h_avg"]
    needed = list(dict.fromkeys(keep + list(METRIC_MEANS.values())))
    complete = means.where(F.col("t_avg").isNotNull() & F.col("h_avg").isNotNull()).select(*needed)
    long = _metric_values(complete, needed)
    b = bands.select(F.col("metric").alias("band_metric"), "lo", "hi", "code", "message")
    if not means.isStreaming and b.count() > max_broadcast_bands:
        return _match_by_cells(long, b).select(*keep, "code", "message")
    b = bands_for_join(b, max_broadcast_bands, cache=True) if means.isStreaming else F.broadcast(b)
    cond = (long["metric"] == b["band_metric"]) & (long["value"] >= b["lo"]) & (long["value"] <= b["hi"])
    return long.join(b, on=cond, how="inner").select(*keep, "code", "message")


# Metric means lie within these bounds, as metrics are 32-bit integers.
_METRIC_RANGE = 2.0**31


def _match_by_cells(values: DataFrame, bands: DataFrame) -> DataFrame:
    """The range join for more bands than can be broadcast, as a join on equal cells.

    A band is laid on the grid whose cells are just as wide as the band or wider, where it meets two cells at most. A value
    lies in one cell of each grid in use, of which there are about thirty, so neither side is dealt out by metric alone.
    """
    lo, hi = F.greatest("lo", F.lit(-_METRIC_RANGE)), F.least("hi", F.lit(_METRIC_RANGE))
    grid = F.greatest(F.lit(0), F.ceil(F.log2(hi - lo))).cast("int")
    cell = lambda value, grid: F.floor(value / F.pow(F.lit(2.0), grid))
    laid = bands.where(lo <= hi).select("*", F.when(hi - lo > 1, grid).otherwise(0).alias("grid"))
    laid = laid.select("*", F.explode(F.sequence(cell(lo, F.col("grid")), cell(hi, F.col("grid")))).alias("cell"))
    grids = [r.grid for r in laid.select("grid").distinct().collect()]
    spread = values.select("*", F.explode(F.lit(grids).cast("array<int>")).alias("value_grid"))
    spread = spread.withColumn("value_cell", cell(F.col("value"), F.col("value_grid")))
    same = (F.col("metric") == F.col("band_metric")) & (F.col("value_grid") == F.col("grid")) & (F.col("value_cell") == F.col("cell"))
    return spread.join(laid, same & F.col("value").between(F.col("lo"), F.col("hi")))


def pair_with_rules(means: DataFrame, rules: DataFrame, max_broadcast_rules: int = DEFAULT_SETTINGS.max_broadcast_bands) -> DataFrame:
    """Every window with every rule row, untested, rule cells unchanged.

    This product is the operator's meaning (windows x rule rows), so its output
    grows with the rule file by design. A rule table of checked small size is
    broadcast, so the window side is never shuffled; a larger one is paired
    without broadcasting, which is slower but gives the same rows.
    """
    r = rules.select(*RULE_COLUMNS)
    side = F.broadcast(r) if r.count() <= max_broadcast_rules else r
    return means.select("start", "end", "t_avg", "h_avg").crossJoin(side)


def complete_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with no null among their eleven columns."""
    return pairs.dropna(how="any")


def alerts_for_codes(alerts: DataFrame, codes: list[str]) -> DataFrame:
    return alerts.where(F.col("code").isin(codes))


def band_sweep(means: DataFrame, ranges: Mapping[str, tuple[int, int]] | None = None) -> DataFrame:
    """What-if counts per whole-number threshold b: windows with mean <= b and with mean >= b.

    A mean v counts toward "at most b" for every b >= ceil(v) and toward "at least
    b" for every b <= floor(v). Counting means per such key is an aggregate, and
    running sums over the sorted keys then give both counts for every b, with no
    pairing of windows and thresholds. Keys outside the grid are clamped to its
    edge (or dropped when they can never count), and every grid point is present
    even when its counts are 0. Shares divide by n, the number of complete windows.
    """
    ranges = ranges or {"temperature": (-10, 50), "humidity": (0, 100)}
    complete = means.where(F.col("t_avg").isNotNull() & F.col("h_avg").isNotNull())
    spark = means.sparkSession
    parts = []
    for metric, (lo, hi) in ranges.items():
        v = F.col(METRIC_MEANS[metric])
        le_key = F.when(F.ceil(v) <= hi, F.greatest(F.ceil(v), F.lit(lo)))
        ge_key = F.when(F.floor(v) >= lo, F.least(F.floor(v), F.lit(hi)))
        one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
        rows = complete.select(
            F.explode(
                F.array(
                    F.struct(
                        le_key.cast("long").alias("b"),
                        F.when(le_key.isNotNull(), one).otherwise(zero).alias("c_le"),
                        zero.alias("c_ge"),
                        one.alias("c_all"),
                    ),
                    F.struct(
                        ge_key.cast("long").alias("b"),
                        zero.alias("c_le"),
                        F.when(ge_key.isNotNull(), one).otherwise(zero).alias("c_ge"),
                        zero.alias("c_all"),
                    ),
                )
            ).alias("r")
        ).select("r.*")
        grid = spark.range(lo, hi + 1).select(F.col("id").alias("b"), zero.alias("c_le"), zero.alias("c_ge"), zero.alias("c_all"))
        per_key = rows.unionByName(grid).groupBy("b").agg(F.sum("c_le").alias("c_le"), F.sum("c_ge").alias("c_ge"), F.sum("c_all").alias("c_all"))
        asc = Window.orderBy(F.col("b").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        desc = Window.orderBy(F.col("b").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        everything = Window.partitionBy(F.lit(metric)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        parts.append(
            per_key.select(
                F.lit(metric).alias("metric"),
                "b",
                F.sum("c_le").over(asc).alias("at_most"),
                F.sum("c_ge").over(desc).alias("at_least"),
                F.sum("c_all").over(everything).alias("n"),
            ).where(F.col("b").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "metric",
        F.col("b").cast("int").alias("b"),
        F.col("at_most").cast("long").alias("at_most"),
        F.col("at_least").cast("long").alias("at_least"),
        F.try_divide(F.col("at_most"), F.col("n")).alias("share_at_most"),
        F.try_divide(F.col("at_least"), F.col("n")).alias("share_at_least"),
    )

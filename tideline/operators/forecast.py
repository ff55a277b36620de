"""Rolling forecasts and the trades they drive.

Rolling straight line (daily closes)
    For closes y1..yW (oldest first, x = 1..W) the least-squares line's value
    at x = W + 1 is sum (6j - 2W - 4) * yj / (W (W - 1)). Closes carry 2 dp, so
    the sum runs over integer cents: the numerator, and the signal
    sign(forecast - yW), are exact integers, and exact ties stay ties.

    A sweep over W collects the widest frame once per row (``collect_list``
    over a bounded ``rowsBetween`` frame), explodes the W grid and slices the
    last W values, instead of one window pass per W.

Long/short positions
    position = clamp(previous + signal, -1, +1) needs no sequential scan.
    Among rows with a non-zero signal, an *anchor* is the first one or one
    that repeats the previous non-zero signal; the position is the signal at
    an even distance from the latest anchor and 0 at an odd distance; rows
    with a zero signal carry the last position.

Rolling polynomial (weekly closes)
    Degree 1-3 least squares through the previous W weeks, evaluated at the
    target week, with x shifted so the target is 0 and the fit done by the
    three-term orthogonal-polynomial recurrence (Forsythe, 1957) with array
    higher-order functions; no matrix is inverted. The fit is not unique
    (NULL) when the window has at most ``degree`` distinct x values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import GREEN, RED, sign_int

OLS_WINDOWS = tuple(range(5, 31))
POLY_DEGREES = (1, 2, 3)
POLY_WINDOWS = tuple(range(5, 13))
TIE_TOLERANCE = 1e-9


#: Rows of a sweep that one task sorts.
TASK_ROWS = 2_000_000


def dealt(rows: DataFrame, settings: int, at_most: int | None = None) -> DataFrame:
    """``rows`` dealt out by ticker into enough tasks for a sweep that repeats each row for every setting.

    Rows that aren't stored would be computed again to count them; ``at_most`` gives a bound on their number instead.
    """
    n_rows = rows.count() if at_most is None else at_most
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, 1 + n_rows * settings // TASK_ROWS)
    return rows.repartition(tasks, "ticker")


def _asum(arr: Column, zero: Column | None = None) -> Column:
    return F.aggregate(arr, F.lit(0.0) if zero is None else zero, lambda acc, v: acc + v)


def rolling_ols(
    daily: DataFrame,
    windows: Sequence[int] = (10,),
    keys: Sequence[str] = ("ticker", "year"),
    price_col: str = "adj_close",
    with_last_day: bool = False,
) -> DataFrame:
    """Next-day forecast of a straight line through the last W closes, per key and W.

    Output: keys, ``window``, ``trade_date``, ``last_close``, ``forecast``,
    ``signal`` and the exact sums ``_sy`` / ``_syy`` / ``_sjy`` (cents) used by
    :func:`rolling_r2`. Rows with fewer than W closes so far in the key, and
    the key's last day, are dropped. ``with_last_day`` keeps that day, whose
    next close isn't known yet.
    """
    keys = list(keys)
    w_max = max(windows)
    w = Window.partitionBy(*keys).orderBy("trade_date")
    frame = w.rowsBetween(-(w_max - 1), Window.currentRow)
    cents = F.rint(F.col(price_col) * F.lit(100.0)).cast("long")
    rows = (
        daily.select(*keys, "trade_date", F.col(price_col).alias("last_close"), cents.alias("_c"))
        .withColumn("_hist", F.collect_list("_c").over(frame))
        .withColumn("_is_last", F.lead("trade_date").over(w).isNull())
        .where(F.lit(with_last_day) | ~F.col("_is_last"))
    )
    grid = F.array(*[F.lit(int(x)) for x in windows])
    rows = rows.withColumn("window", F.explode(grid)).where(F.size("_hist") >= F.col("window"))
    W = F.col("window").cast("long")
    y = F.slice("_hist", F.size("_hist") - F.col("window") + F.lit(1), F.col("window"))
    rows = rows.withColumn("_y", y)
    weighted = F.transform("_y", lambda v, i: (F.lit(6) * (i + F.lit(1)) - F.lit(2) * W - F.lit(4)) * v)
    num = F.aggregate(weighted, F.lit(0).cast("long"), lambda acc, v: acc + v)
    denom = W * (W - F.lit(1))
    rows = rows.withColumn("_num", num).withColumn(
        "_sy", F.aggregate("_y", F.lit(0).cast("long"), lambda acc, v: acc + v)
    ).withColumn(
        "_syy", F.aggregate("_y", F.lit(0).cast("long"), lambda acc, v: acc + v * v)
    ).withColumn(
        "_sjy", F.aggregate(F.transform("_y", lambda v, i: (i + F.lit(1)) * v), F.lit(0).cast("long"), lambda acc, v: acc + v)
    )
    forecast = F.col("_num").cast("double") / denom.cast("double") / F.lit(100.0)
    signal = sign_int(F.col("_num") - denom * F.col("_c"))
    return rows.select(
        *keys,
        F.col("window").cast("int").alias("window"),
        "trade_date",
        "last_close",
        forecast.alias("forecast"),
        signal.alias("signal"),
        "_sy",
        "_syy",
        "_sjy",
    )


def rolling_r2(forecasts: DataFrame, keys: Sequence[str] = ("ticker", "year")) -> DataFrame:
    """Reference-style R-squared of each window and the ordinary one, with the mean per key and W.

    ref_r2 = 1 - (last - forecast)^2 / (W * var_pop), comparing the window with
    itself after replacing its last close by the forecast; ols_r2 is the
    squared correlation of the closes with x = 1..W. Both NULL for a flat window.
    """
    keys = list(keys)
    W = F.col("window").cast("long")
    w_syy = (W * F.col("_syy") - F.col("_sy") * F.col("_sy")).cast("double")  # W^2 * var_pop, in cents^2
    fc_cents = F.col("forecast") * F.lit(100.0)
    last_cents = F.rint(F.col("last_close") * F.lit(100.0))
    ref = F.when(w_syy > 0, F.lit(1.0) - (last_cents - fc_cents) * (last_cents - fc_cents) * W.cast("double") / w_syy)
    sxy = (W * F.col("_sjy")).cast("double") - (W * (W + F.lit(1))).cast("double") / F.lit(2.0) * F.col("_sy").cast("double")
    wsxx = (W * W * (W * W - F.lit(1))).cast("double") / F.lit(12.0)
    ols = F.when(w_syy > 0, sxy * sxy / (wsxx * w_syy))
    out = forecasts.select(*keys, "window", "trade_date", ref.alias("ref_r2"), ols.alias("ols_r2"))
    return out.withColumn("mean_ref_r2", F.avg("ref_r2").over(Window.partitionBy(*keys, "window")))


def positions(forecasts: DataFrame, keys: Sequence[str] = ("ticker", "year", "window")) -> DataFrame:
    """Daily position from the signals: +1 Long, -1 Short, 0 No (clamped running sum of signals)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("trade_date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.col("signal")
    nz = s != 0
    rows = forecasts.withColumn("_prev_nz", F.last(F.when(nz, s), ignorenulls=True).over(before))
    rows = rows.withColumn("_nz_idx", F.sum(nz.cast("int")).over(upto))
    anchor = nz & (F.col("_prev_nz").isNull() | (F.col("_prev_nz") == s))
    rows = rows.withColumn("_anchor_idx", F.last(F.when(anchor, F.col("_nz_idx")), ignorenulls=True).over(upto))
    at_signal = F.when(nz, F.when((F.col("_nz_idx") - F.col("_anchor_idx")) % 2 == 0, s).otherwise(F.lit(0)))
    rows = rows.withColumn("_pos_nz", at_signal)
    pos = F.coalesce(F.last("_pos_nz", ignorenulls=True).over(upto), F.lit(0))
    text = F.when(F.col("position") == 1, F.lit("Long")).when(F.col("position") == -1, F.lit("Short")).otherwise(F.lit("No"))
    rows = rows.withColumn("position", pos.cast("int"))
    return rows.withColumn("position_text", text).drop("_prev_nz", "_nz_idx", "_anchor_idx", "_pos_nz")


def trade_ledger(pos: DataFrame, keys: Sequence[str] = ("ticker", "year", "window")) -> DataFrame:
    """Every long or short trade: entry and exit day and price, days held and P/L on $100.

    A trade opens where the position leaves 0 and closes on the first later
    day it is 0 again. Trades still open at the end have NULL exit and P/L
    and count days up to the last day.
    """
    return _trades(pos, keys).where(F.col("_trade") > 0).drop("_trade")


def _trades(pos: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The trade ledger, with the days before a key's first trade as its trade 0."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("trade_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    prev = F.coalesce(F.lag("position").over(w), F.lit(0))
    rows = (
        pos.withColumn("_idx", F.row_number().over(w))
        .withColumn("_last_idx", F.max("_idx").over(whole))
        .withColumn("_open", (F.col("position") != 0) & (prev == 0))
        .withColumn("_trade", F.sum(F.col("_open").cast("int")).over(upto))
    )
    closing = F.when(F.col("position") == 0, F.struct(F.col("_idx").alias("i"), F.col("trade_date").alias("d"), F.col("last_close").alias("c")))
    trades = rows.groupBy(*keys, "_trade").agg(
        F.min_by("trade_date", "_idx").alias("entry_date"),
        F.min_by("position", "_idx").alias("_side"),
        F.min_by("last_close", "_idx").alias("entry_price"),
        F.min("_idx").alias("_entry_idx"),
        F.min(closing).alias("_exit"),
        F.max("_last_idx").alias("_last_idx"),
    )
    side = F.col("_side")
    exit_price = F.col("_exit.c")
    pl = side.cast("double") * (exit_price - F.col("entry_price")) * F.lit(100.0) / F.col("entry_price")
    days = F.coalesce(F.col("_exit.i"), F.col("_last_idx")) - F.col("_entry_idx")
    return trades.select(
        *keys,
        "_trade",
        "entry_date",
        F.col("_exit.d").alias("exit_date"),
        F.when(side == 1, F.lit("Long")).otherwise(F.lit("Short")).alias("side"),
        "entry_price",
        exit_price.alias("exit_price"),
        days.cast("int").alias("days_held"),
        pl.alias("pl"),
    )


def trade_stats(pos: DataFrame, keys: Sequence[str] = ("ticker", "year", "window")) -> DataFrame:
    """Trade counts, mean P/L overall and by side, mean days held by side, per key.

    Counts and P/L use closed trades; mean days include open trades. Every
    key with a position row appears, with NULL for undefined means.
    """
    traded = F.col("_trade") > 0
    closed = traded & F.col("pl").isNotNull()
    is_long, is_short = traded & (F.col("side") == "Long"), traded & (F.col("side") == "Short")
    return _trades(pos, keys).groupBy(*keys).agg(
        F.count_if(closed & is_long).alias("long_count"),
        F.count_if(closed & is_short).alias("short_count"),
        F.avg(F.when(closed, F.col("pl"))).alias("avg_pl"),
        F.avg(F.when(closed & is_long, F.col("pl"))).alias("avg_pl_long"),
        F.avg(F.when(closed & is_short, F.col("pl"))).alias("avg_pl_short"),
        F.avg(F.when(is_long, F.col("days_held"))).alias("avg_long_days"),
        F.avg(F.when(is_short, F.col("days_held"))).alias("avg_short_days"),
    )


def open_positions(daily: DataFrame, window: int = 10) -> DataFrame:
    """What to hold next for each ticker, as of its latest day, and the paper profit of the trade that is open.

    Only the calendar year of the latest day counts. Forecast and signal are NULL while that year has
    fewer than ``window`` days; entry, days held and profit are NULL without an open trade.
    """
    latest = F.max("year").over(Window.partitionBy("ticker"))
    days = daily.select("ticker", "year", "trade_date", "adj_close").withColumn("_latest", latest).where(F.col("year") == F.col("_latest"))
    held = positions(rolling_ols(days, (window,), with_last_day=True))
    now = held.groupBy("ticker").agg(F.max_by(F.struct("forecast", "signal", "position_text"), "trade_date").alias("now"))
    trades = trade_ledger(held).where(F.col("exit_date").isNull()).select("ticker", "side", "entry_date", "entry_price", "days_held")
    last = days.groupBy("ticker").agg(F.max("trade_date").alias("last_date"), F.max_by("adj_close", "trade_date").alias("last_close"))
    side = F.when(F.col("side") == "Long", 1.0).when(F.col("side") == "Short", -1.0)
    return last.join(now, "ticker", "left").join(trades, "ticker", "left").select(
        "ticker",
        "last_date",
        "last_close",
        "now.forecast",
        "now.signal",
        F.coalesce("now.position_text", F.lit("No")).alias("position"),
        "entry_date",
        "entry_price",
        "days_held",
        (side * (F.col("last_close") - F.col("entry_price")) * 100.0 / F.col("entry_price")).alias("open_pl"),
    )


# --- rolling polynomial on weekly closes ---------------------------------------------------------


def _with_polys_at_zero(rows: DataFrame, xs: str, ys: str) -> DataFrame:
    """Add ``_f1``, ``_f2`` and ``_f3``: least-squares polynomials of these degrees through (xs, ys), evaluated at x = 0.

    A degree adds one term to the degree below, so one pass gives all three. Each recurrence term is its own column, so every array pass runs once per
    row instead of being re-expanded inside later terms.
    """
    x = F.col(xs)
    rows = rows.withColumn("_n", F.size(x).cast("double"))
    rows = rows.withColumn("_a1", _asum(x) / F.col("_n"))
    rows = rows.withColumn("_p1", F.transform(x, lambda v: v - F.col("_a1")))
    rows = rows.withColumn("_s1", _asum(F.transform("_p1", lambda v: v * v)))
    # A window with too few distinct x values has a zero norm; try_divide turns
    # the fit into NULL there instead of failing the job.
    rows = rows.withColumn("_a2", F.try_divide(_asum(F.zip_with(x, F.col("_p1"), lambda u, p: u * p * p)), F.col("_s1")))
    rows = rows.withColumn("_b1", F.col("_s1") / F.col("_n"))
    rows = rows.withColumn("_p2", F.zip_with(x, F.col("_p1"), lambda u, p: (u - F.col("_a2")) * p - F.col("_b1")))
    rows = rows.withColumn("_s2", _asum(F.transform("_p2", lambda v: v * v)))
    rows = rows.withColumn("_a3", F.try_divide(_asum(F.zip_with(x, F.col("_p2"), lambda u, p: u * p * p)), F.col("_s2")))
    rows = rows.withColumn("_b2", F.try_divide(F.col("_s2"), F.col("_s1")))
    rows = rows.withColumn(
        "_p3", F.zip_with(F.zip_with(x, F.col("_p2"), lambda u, q: (u - F.col("_a3")) * q), F.col("_p1"), lambda t, p: t - F.col("_b2") * p)
    )
    rows = rows.withColumn("_s3", _asum(F.transform("_p3", lambda v: v * v)))
    y = F.col(ys)
    coef = {j: F.try_divide(_asum(F.zip_with(y, F.col(f"_p{j}"), lambda a, b: a * b)), F.col(f"_s{j}")) for j in (1, 2, 3)}
    rows = rows.withColumn("_c0", _asum(y) / F.col("_n"))
    for j in (1, 2, 3):
        rows = rows.withColumn(f"_c{j}", coef[j])
    q1 = -F.col("_a1")
    q2 = -F.col("_a2") * q1 - F.col("_b1")
    q3 = -F.col("_a3") * q2 - F.col("_b2") * q1
    rows = rows.withColumn("_f1", F.col("_c0") + F.col("_c1") * q1)
    rows = rows.withColumn("_f2", F.col("_f1") + F.col("_c2") * q2)
    rows = rows.withColumn("_f3", F.col("_f2") + F.col("_c3") * q3)
    temp = ["_n", "_a1", "_p1", "_s1", "_a2", "_b1", "_p2", "_s2", "_a3", "_b2", "_p3", "_s3", "_c0", "_c1", "_c2", "_c3"]
    return rows.drop(*temp)


def rolling_poly(
    weeks: DataFrame,
    degrees: Sequence[int] = POLY_DEGREES,
    windows: Sequence[int] = POLY_WINDOWS,
    keys: Sequence[str] = ("ticker",),
    x_col: str = "week_number",
    close_col: str = "adj_close",
) -> DataFrame:
    """Forecast of each week's close from a degree-d fit to the previous W weeks (x = ``x_col``).

    Weeks are ordered by (year, week_number) within the key, across years, so
    x falls back to 0 after New Year. Output: keys, ``degree``, ``window``,
    ``year``, ``week_number``, ``label``, ``forecast``, ``prev_close``, ``prev_label``.
    Only weeks with at least W earlier weeks are returned.
    """
    keys = list(keys)
    w_max = max(windows)
    w = Window.partitionBy(*keys).orderBy("year", "week_number")
    frame = w.rowsBetween(-w_max, -1)
    hist = F.collect_list(F.struct(F.col(x_col).cast("double").alias("x"), F.col(close_col).alias("y"))).over(frame)
    rows = weeks.select(
        *keys, "year", "week_number", "label", F.col(x_col).cast("double").alias("_x0"), hist.alias("_hist"),
        F.lag(close_col).over(w).alias("prev_close"), F.lag("label").over(w).alias("prev_label"),
    )
    rows = rows.withColumn("window", F.explode(F.array(*[F.lit(int(win)) for win in windows]))).where(F.size("_hist") >= F.col("window"))
    part = F.slice("_hist", F.size("_hist") - F.col("window") + F.lit(1), F.col("window"))
    rows = rows.withColumn("_xs", F.transform(part, lambda s: s["x"] - F.col("_x0"))).withColumn(
        "_ys", F.transform(part, lambda s: s["y"])
    )
    rows = _with_polys_at_zero(rows, "_xs", "_ys").withColumn("_distinct", F.size(F.array_distinct("_xs")))
    fits = [
        F.struct(F.lit(int(d)).alias("degree"), F.when(F.col("_distinct") > d, F.col(f"_f{d}")).alias("forecast")) for d in degrees
    ]
    rows = rows.withColumn("_fit", F.explode(F.array(*fits)))
    return rows.select(
        *keys, "_fit.degree", "window", "year", "week_number", "label", "_fit.forecast", "prev_close", "prev_label",
    )


def direction_labels(forecasts: DataFrame, keys: Sequence[str] = ("ticker", "degree", "window"), tol: float = TIE_TOLERANCE) -> DataFrame:
    """Green when the forecast beats the previous close by more than ``tol``, Red when below.

    A tie repeats the last non-tie prediction of the key, or takes the
    previous week's true label when there is none; a NULL forecast gives NULL.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("year", "week_number")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    diff = F.col("forecast") - F.col("prev_close")
    raw = F.when(diff > tol, F.lit(GREEN)).when(diff < -tol, F.lit(RED))
    rows = forecasts.withColumn("_raw", raw)
    carried = F.last("_raw", ignorenulls=True).over(upto)
    pred = F.when(F.col("forecast").isNotNull(), F.coalesce(carried, F.col("prev_label")))
    return rows.withColumn("prediction", pred).drop("_raw")

"""Change-of-trend test: best split of a month into two straight lines, and its F-test.

Per (ticker, year, month), days are numbered x = 1..n by date. For every split
k = 2..n-1 the two segments' least-squares errors come from running sums
(prefix) and total-minus-prefix (suffix) of x, y, x^2, y^2 and xy, so every
split of every month is scored in one window pass. Closes carry 2 dp, so the
sums are exact integers in cents; each segment's residual sum of squares is
(C B - A^2) / (m B) with A, B, C the exact centred cross products, computed
in decimal arithmetic so no cancellation occurs.

The F statistic has 2 numerator degrees of freedom, so its tail has a closed
form: p = (S / L)^(nu / 2) and the critical value is (nu/2)(alpha^(-2/nu) - 1).
The p-value is nominal: the split was chosen to minimise S, which the test
ignores (it rejects more often than alpha).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.columns import round_significant

SIG_DIGITS = 9


def _segment_sse(m: Column, sx: Column, sxx: Column, sy: Column, syy: Column, sxy: Column) -> Column:
    """Residual sum of squares (dollars^2) of a line through m points from exact sums in cents."""
    dec = "decimal(20,0)"
    a = m.cast(dec) * sxy.cast(dec) - sx.cast(dec) * sy.cast(dec)
    b = m.cast(dec) * sxx.cast(dec) - sx.cast(dec) * sx.cast(dec)
    c = m.cast(dec) * syy.cast(dec) - sy.cast(dec) * sy.cast(dec)
    num = c * b - a * a
    sse = num.cast("double") / (m.cast("double") * b.cast("double")) / F.lit(10000.0)
    return F.when(m <= 2, F.lit(0.0)).otherwise(sse)


def trend_break_search(daily: DataFrame, keys: Sequence[str] = ("ticker", "year", "month"), price_col: str = "adj_close") -> DataFrame:
    """Split day minimising the two-line SSE per key; NULL split for months of at most 3 days."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("trade_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    y = F.rint(F.col(price_col) * F.lit(100.0)).cast("long")
    rows = daily.select(*keys, "trade_date", y.alias("_y")).withColumn("_k", F.row_number().over(w).cast("long"))
    rows = rows.withColumn("_xy", F.col("_k") * F.col("_y")).withColumn("_yy", F.col("_y") * F.col("_y"))
    for c in ("_y", "_yy", "_xy"):
        rows = rows.withColumn(f"{c}_p", F.sum(c).over(upto)).withColumn(f"{c}_t", F.sum(c).over(whole))
    rows = rows.withColumn("_n", F.count(F.lit(1)).over(whole))
    k, n = F.col("_k"), F.col("_n")
    sx1 = k * (k + 1) / 2
    sxx1 = k * (k + 1) * (2 * k + 1) / 6
    sxt = n * (n + 1) / 2
    sxxt = n * (n + 1) * (2 * n + 1) / 6
    sse1 = _segment_sse(k, sx1.cast("long"), sxx1.cast("long"), F.col("_y_p"), F.col("_yy_p"), F.col("_xy_p"))
    sse2 = _segment_sse(
        n - k,
        (sxt - sx1).cast("long"),
        (sxxt - sxx1).cast("long"),
        F.col("_y_t") - F.col("_y_p"),
        F.col("_yy_t") - F.col("_yy_p"),
        F.col("_xy_t") - F.col("_xy_p"),
    )
    total = _segment_sse(n, sxt.cast("long"), sxxt.cast("long"), F.col("_y_t"), F.col("_yy_t"), F.col("_xy_t"))
    rows = rows.withColumn("_s", sse1 + sse2).withColumn("_l", total)
    candidate = (k >= 2) & (k <= n - 1)
    order = F.struct(round_significant("_s", SIG_DIGITS), k)
    agg = rows.groupBy(*keys).agg(
        F.first("_n").cast("int").alias("n_days"),
        F.first("_l").alias("sse_one"),
        F.min_by(F.when(candidate, F.struct(k.alias("k"), F.col("_s").alias("s"))), F.when(candidate, order)).alias("_best"),
    )
    ok = F.col("n_days") > 3
    return agg.select(
        *keys,
        "n_days",
        F.when(ok, F.col("_best.k")).cast("int").alias("break_k"),
        "sse_one",
        F.when(ok, F.col("_best.s")).alias("sse_two"),
    )


def trend_f_test(breaks: DataFrame, keys: Sequence[str] = ("ticker", "year", "month"), alpha: float = 0.05) -> DataFrame:
    """F statistic, critical value, nominal p-value and Reject/Accept per key.

    NULL when n_days <= 4 or the single-line SSE is 0; a perfect two-line fit
    (S = 0 < L) gives p = 0, Reject and a NULL statistic.
    """
    keys = list(keys)
    L, S = F.col("sse_one"), F.col("sse_two")
    nu = (F.col("n_days") - F.lit(4)).cast("double")
    defined = (F.col("n_days") > 4) & (L > 0)
    f_stat = F.when(defined & (S > 0), ((L - S) / F.lit(2.0)) / (S / nu))
    p_value = F.when(defined, F.when(S > 0, F.pow(S / L, nu / F.lit(2.0))).otherwise(F.lit(0.0)))
    crit = F.when(defined, nu / F.lit(2.0) * (F.pow(F.lit(float(alpha)), F.lit(-2.0) / nu) - F.lit(1.0)))
    decision = F.when(defined, F.when(p_value < F.lit(float(alpha)), F.lit("Reject")).otherwise(F.lit("Accept")))
    return breaks.select(
        *keys,
        "break_k",
        f_stat.alias("f_stat"),
        crit.alias("f_critical"),
        p_value.alias("p_value"),
        decision.alias("decision"),
    )

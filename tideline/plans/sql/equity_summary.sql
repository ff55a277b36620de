-- Extremes and final balance per (ticker, strategy), balances rounded to 2 dp half to even.
WITH curves AS (
  SELECT ticker, week_number, 'true_labels' AS strategy, balance FROM compat_curve WHERE year = 2019
  UNION ALL SELECT ticker, week_number, 'true_labels_weekly', balance FROM weekly_curve WHERE year = 2019
  UNION ALL SELECT ticker, week_number, 'buy_and_hold', balance FROM hold_curve WHERE year = 2019
), r AS (SELECT *, round_even(balance * 100.0, 0) / 100.0 AS rb FROM curves)
SELECT ticker, strategy, max(rb) AS max_balance, min(rb) AS min_balance, arg_max(rb, week_number) AS final_balance,
       CAST(min(week_number) FILTER (WHERE rb = mx) AS INTEGER) AS max_week,
       CAST(min(week_number) FILTER (WHERE rb = mn) AS INTEGER) AS min_week
FROM (SELECT *, max(rb) OVER (PARTITION BY ticker, strategy) AS mx, min(rb) OVER (PARTITION BY ticker, strategy) AS mn FROM r)
GROUP BY ticker, strategy

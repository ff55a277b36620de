-- Weekly features from integer thousandths of the daily return.
SELECT ticker, year, week_number,
       CAST(s1 AS DOUBLE) / CAST(n AS DOUBLE) / 1000.0 AS mean_return,
       CASE WHEN n > 1 THEN sqrt(CAST(n * s2 - s1 * s1 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) / 1000.0 ELSE 0.0 END AS volatility,
       open, adj_close, CAST(n AS INTEGER) AS n_days
FROM (
  SELECT ticker, year, week_number, count(*) AS n, sum(k) AS s1, sum(k * k) AS s2,
         arg_min(open, trade_date) AS open, arg_max(adj_close, trade_date) AS adj_close
  FROM (SELECT *, CAST(round_even(return_pct * 1000.0, 0) AS BIGINT) AS k FROM daily)
  GROUP BY ticker, year, week_number
)

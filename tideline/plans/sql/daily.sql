-- Daily table: calendar fields, Sunday-first week (strftime %U), rounded prices, 3-dp percent return.
SELECT ticker, trade_date,
       CAST(year(trade_date) AS INTEGER) AS year,
       CAST(month(trade_date) AS INTEGER) AS month,
       CAST(day(trade_date) AS INTEGER) AS day,
       dayname(trade_date) AS weekday,
       CAST(strftime(trade_date, '%U') AS INTEGER) AS week_number,
       CAST(year(trade_date) AS VARCHAR) || '-' || strftime(trade_date, '%U') AS year_week,
       round_even(open * 100.0, 0) / 100.0 AS open,
       round_even(high * 100.0, 0) / 100.0 AS high,
       round_even(low * 100.0, 0) / 100.0 AS low,
       round_even(close * 100.0, 0) / 100.0 AS close,
       round_even(adj_close * 100.0, 0) / 100.0 AS adj_close,
       volume,
       round_even(coalesce(100.0 * (adj_close / lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1.0), 0.0) * 1000.0, 0) / 1000.0 AS return_pct
FROM current_bars

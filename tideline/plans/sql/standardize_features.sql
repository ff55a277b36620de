-- Per-ticker z-scores with 2018 mean and population deviation (0 becomes 1).
WITH s AS (
  SELECT ticker, avg(mean_return) AS m1, stddev_pop(mean_return) AS d1, avg(volatility) AS m2, stddev_pop(volatility) AS d2
  FROM labelled WHERE year = 2018 GROUP BY ticker
)
SELECT l.ticker, l.year, l.week_number, CASE WHEN l.year = 2018 THEN 'train' ELSE 'test' END AS split,
       (l.mean_return - s.m1) / CASE WHEN s.d1 = 0 THEN 1.0 ELSE s.d1 END AS z_mean_return,
       (l.volatility - s.m2) / CASE WHEN s.d2 = 0 THEN 1.0 ELSE s.d2 END AS z_volatility,
       l.label
FROM labelled l JOIN s USING (ticker) WHERE l.year IN (2018, 2019)

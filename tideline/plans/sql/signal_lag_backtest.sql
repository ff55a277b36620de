-- Previous week's true label (last 2018 week for the first 2019 week; Red if none), weekly timing.
WITH lagged AS (
  SELECT * FROM (
    SELECT *, coalesce(lag(label) OVER (PARTITION BY ticker ORDER BY year, week_number), 'Red') AS used_label
    FROM labelled WHERE year IN (2018, 2019)
  ) WHERE year = 2019
), h AS (SELECT *, used_label = 'Green' AS held FROM lagged)
SELECT ticker, year, week_number, used_label,
       100.0 * product(g) OVER (PARTITION BY ticker ORDER BY week_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM (
  SELECT *, CASE WHEN NOT held THEN 1.0
                 WHEN NOT coalesce(lag(held) OVER o, false) THEN adj_close / open
                 ELSE adj_close / lag(adj_close) OVER o END AS g
  FROM h WINDOW o AS (PARTITION BY ticker ORDER BY week_number)
)

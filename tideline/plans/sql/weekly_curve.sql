-- True-label balance per ticker-year, invested exactly in Green weeks.
SELECT ticker, year, week_number, label,
       100.0 * product(g) OVER (PARTITION BY ticker, year ORDER BY week_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM (
  SELECT *, CASE WHEN NOT h THEN 1.0
                 WHEN NOT coalesce(lag(h) OVER o, false) THEN adj_close / open
                 ELSE adj_close / lag(adj_close) OVER o END AS g
  FROM (SELECT *, coalesce(label = 'Green', false) AS h FROM labelled)
  WINDOW o AS (PARTITION BY ticker, year ORDER BY week_number)
)

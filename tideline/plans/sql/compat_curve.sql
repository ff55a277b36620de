-- True-label balance per ticker-year with the original code's timing (window product form).
SELECT ticker, year, week_number, label,
       CASE WHEN n = 1 THEN 100.0
            ELSE 100.0 * product(g) OVER (PARTITION BY ticker, year ORDER BY week_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 * CASE WHEN NOT h AND coalesce(next_h, false) THEN adj_close / next_open ELSE 1.0 END
       END AS balance
FROM (
  SELECT *, CASE WHEN NOT h THEN 1.0
                 WHEN NOT coalesce(prev_h, false) THEN adj_close / open
                 ELSE adj_close / prev_close END AS g
  FROM (
    SELECT *, lag(h) OVER o AS prev_h, lead(h) OVER o AS next_h, lag(adj_close) OVER o AS prev_close, lead(open) OVER o AS next_open
    FROM (
      SELECT *, CASE WHEN t <= 1 THEN coalesce(first_label = 'Green', false) ELSE coalesce(label <> 'Red', true) END AS h
      FROM (
        SELECT *, row_number() OVER o - 1 AS t, count(*) OVER (PARTITION BY ticker, year) AS n,
               first_value(label) OVER o AS first_label
        FROM labelled
        WINDOW o AS (PARTITION BY ticker, year ORDER BY week_number)
      )
    )
    WINDOW o AS (PARTITION BY ticker, year ORDER BY week_number)
  )
)

-- Green share of labelled weeks per current sector and year.
WITH listing AS (
  SELECT upper(trim(ticker)) AS ticker, arg_max(sector, updated_at) AS sector FROM securities GROUP BY 1
)
SELECT l.sector, w.year, count(DISTINCT w.ticker) AS n_tickers, count(*) AS n_weeks,
       count(*) FILTER (WHERE w.label = 'Green') AS green_weeks,
       100.0 * count(*) FILTER (WHERE w.label = 'Green') / count(*) AS green_pct
FROM labelled w LEFT JOIN listing l USING (ticker)
GROUP BY l.sector, w.year

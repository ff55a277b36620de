-- Green when mean return >= and volatility <= the ticker-year medians.
SELECT ticker, year, week_number, mean_return, volatility, open, adj_close,
       CASE WHEN mean_return >= median(mean_return) OVER (PARTITION BY ticker, year)
             AND volatility <= median(volatility) OVER (PARTITION BY ticker, year)
            THEN 'Green' ELSE 'Red' END AS label
FROM weekly

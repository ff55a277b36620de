SELECT ticker, year, median(mean_return) AS median_return, median(volatility) AS median_volatility,
       CAST(count(*) AS INTEGER) AS n_weeks
FROM weekly GROUP BY ticker, year

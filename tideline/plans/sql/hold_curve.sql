-- Buy-and-hold balance per ticker-year: bought at the first weekly open, valued at each weekly close.
SELECT ticker, year, week_number,
       100.0 / first_value(open) OVER (PARTITION BY ticker, year ORDER BY week_number) * adj_close AS balance
FROM weekly

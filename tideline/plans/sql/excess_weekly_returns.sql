-- Weekly mean return of every ticker next to the benchmark's in the same week.
SELECT w.ticker, w.year, w.week_number, w.mean_return, b.mean_return AS bench_mean_return,
       w.mean_return - b.mean_return AS excess_return, w.mean_return - b.mean_return > 0 AS beat
FROM weekly w JOIN weekly b ON b.ticker = 'BMK00' AND b.year = w.year AND b.week_number = w.week_number
WHERE w.ticker <> 'BMK00'

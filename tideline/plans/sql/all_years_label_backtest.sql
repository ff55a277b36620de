SELECT c.ticker, c.year, c.n_weeks, c.final_compat, w.final_weekly, h.final_buy_hold
FROM (SELECT ticker, year, count(*) AS n_weeks, arg_max(balance, week_number) AS final_compat FROM compat_curve GROUP BY ticker, year) c
JOIN (SELECT ticker, year, arg_max(balance, week_number) AS final_weekly FROM weekly_curve GROUP BY ticker, year) w USING (ticker, year)
JOIN (SELECT ticker, year, arg_max(balance, week_number) AS final_buy_hold FROM hold_curve GROUP BY ticker, year) h USING (ticker, year)

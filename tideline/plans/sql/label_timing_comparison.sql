SELECT c.ticker, c.final_compat, w.final_weekly, c.final_compat - w.final_weekly AS diff
FROM (SELECT ticker, arg_max(balance, week_number) AS final_compat FROM compat_curve WHERE year = 2019 GROUP BY ticker) c
JOIN (SELECT ticker, arg_max(balance, week_number) AS final_weekly FROM weekly_curve WHERE year = 2019 GROUP BY ticker) w
USING (ticker)

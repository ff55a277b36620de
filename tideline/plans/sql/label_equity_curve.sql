SELECT ticker, year, week_number, label, balance FROM compat_curve WHERE year = 2019

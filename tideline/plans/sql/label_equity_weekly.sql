SELECT ticker, year, week_number, label, balance FROM weekly_curve WHERE year = 2019

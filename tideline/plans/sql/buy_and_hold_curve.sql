SELECT ticker, year, week_number, balance FROM hold_curve WHERE year = 2019

SELECT feature_id, bar_id, ticker, date, target, row_no, subset FROM ${training_set_by_position}

SELECT * FROM ${finite_bars}
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1

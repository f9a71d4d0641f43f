SELECT ticker, index, date, open, high, low, close, volume, capital_gains
FROM ${newest_download_lines}
WHERE date IS NOT NULL

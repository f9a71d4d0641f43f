WITH series AS (SELECT index AS id, ticker, date AS moment, close AS price FROM ${clean_raw_files_job}),
joined AS (
    SELECT f.* RENAME (id AS feature_id, moment AS date), b.id AS bar_id, b.price AS close
    FROM ${series_indicators} f
    JOIN series b ON b.ticker = f.ticker AND b.moment = f.moment
    WHERE f.sma_50 IS NOT NULL
)
SELECT ticker, date, feature_id AS feature_index, bar_id AS bar_index,
    * EXCLUDE (ticker, date, feature_id, bar_id, label_date)
FROM ${direction_labels}

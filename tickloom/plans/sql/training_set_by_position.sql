SELECT *, row_number() OVER (ORDER BY ticker, date, feature_id, bar_id) AS row_no,
    if(row_no <= count(*) OVER () * 4 // 5, 'train', 'test') AS subset
FROM ${training_set}

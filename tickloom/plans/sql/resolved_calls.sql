SELECT * FROM ${calls_with_closes} WHERE target IS NOT NULL

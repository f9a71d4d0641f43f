WITH joined AS ${feature_bar_join}
SELECT * FROM ${direction_labels}

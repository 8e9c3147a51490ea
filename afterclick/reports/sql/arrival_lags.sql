-- All the lags that approx_arrival_lag_quantiles picks from.
SELECT region, list(loaded_us - ts_us) FROM tracked WHERE loaded_us - ts_us IS NOT NULL GROUP BY ALL

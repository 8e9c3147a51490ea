SELECT conversionId, region, user_id, click_id, activity, ts_us, loaded_us
FROM tracked WHERE conversionId IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY conversionId
    ORDER BY loaded_us DESC NULLS LAST, region DESC, user_id DESC NULLS LAST, click_id DESC NULLS LAST,
             ts_us DESC NULLS LAST, activity DESC NULLS LAST)

WITH tracked AS (
    -- The four regional tables, stacked.
    SELECT region, user_id, epoch_us(conversionTimestamp) AS ts_us,
           CAST(make_timestamp(epoch_us(conversionTimestamp)) AS DATE) AS utc_date,
           floodlightActivity AS activity, conversionVisitExternalClickId AS click_id, conversionDate AS event_date,
           floodlightEventRequestString AS request, conversionId, campaignId, deviceSegment,
           epoch_us(loadedAt) AS loaded_us,
           coalesce(user_id <> 'undefined', false) AS is_valid,
           coalesce(floodlightActivity = 'Floodlight - Sign Up Completed', false) AS is_signup,
           coalesce(floodlightActivity = 'Floodlight - Publish Completed', false) AS is_publish,
           nullif(regexp_extract(floodlightEventRequestString, 'msclkid=(\w+)', 1), '') AS url_id
    FROM (SELECT 'apac' AS region, * FROM conversions_apac
          UNION ALL BY NAME SELECT 'emea' AS region, * FROM conversions_emea
          UNION ALL BY NAME SELECT 'latam' AS region, * FROM conversions_latam
          UNION ALL BY NAME SELECT 'na' AS region, * FROM conversions_na)
), usable AS (
    SELECT * FROM tracked WHERE is_valid AND ts_us IS NOT NULL
), window_rows AS (
    -- Each usable row once for every day whose window holds it.
    SELECT *, strftime(run_date, '%Y%m%d') AS partition_day
    FROM (SELECT *, utc_date + CAST(unnest(range(8)) AS INTEGER) AS run_date FROM usable)
    WHERE ts_us BETWEEN epoch_us(run_date - 7) AND epoch_us(run_date)
), seen_window_rows AS (
    -- Those that were loaded by the start of that day's run.
    SELECT * FROM window_rows
    WHERE loaded_us IS NULL OR loaded_us <= epoch_us(timezone('Australia/Sydney', run_date + INTERVAL 30 HOUR))
), judged_rows AS (
    -- Window rows with their user's progress in that window.
    SELECT *, min(qualifying_us) OVER same AS first_us, max(qualifying_us) OVER same AS last_us,
           count(qualifying_us) FILTER (event_date IS NOT NULL) OVER same AS n_dated
    FROM (SELECT *, CASE WHEN is_publish AND ts_us > signup_us THEN ts_us END AS qualifying_us
          FROM (SELECT *, min(ts_us) FILTER (is_signup) OVER (PARTITION BY partition_day, user_id) AS signup_us
                FROM window_rows))
    WINDOW same AS (PARTITION BY partition_day, user_id)
), activated_rows AS (
    SELECT * FROM judged_rows WHERE n_dated >= 2 AND last_us - first_us > 86400000000
), activations AS (
    SELECT DISTINCT partition_day, user_id, signup_us, first_us, last_us, n_dated FROM activated_rows
), touches AS (
    SELECT partition_day, user_id, click_id, ts_us, count(*) AS n_rows
    FROM activated_rows WHERE ts_us = last_us GROUP BY ALL
), seen_activations AS (
    SELECT partition_day, user_id, max(ts_us) AS ts_us
    FROM (SELECT *, min(ts_us) FILTER (is_signup) OVER (PARTITION BY partition_day, user_id) AS signup_us
          FROM seen_window_rows)
    WHERE is_publish AND ts_us > signup_us
    GROUP BY ALL HAVING count(event_date) >= 2 AND max(ts_us) - min(ts_us) > 86400000000
), seen_touches AS (
    SELECT DISTINCT partition_day, user_id, click_id, ts_us
    FROM seen_window_rows JOIN seen_activations USING (partition_day, user_id, ts_us)
), offers AS (
    SELECT partition_day, user_id, url_id AS id, ts_us, true AS from_url FROM activated_rows WHERE url_id IS NOT NULL
    UNION ALL SELECT partition_day, user_id, click_id, ts_us, false FROM touches
), secondary_shards AS (
    SELECT partition_day, id AS Microsoft_Click_ID, 'Repeat Activation' AS Conversion_Name,
           strftime(make_timestamp(max(ts_us)) + INTERVAL 11 HOUR, '%Y-%m-%d %H:%M:%S') AS Conversion_Time,
           CAST(NULL AS DOUBLE) AS Conversion_Value, CAST(NULL AS VARCHAR) AS Conversion_Currency
    FROM offers GROUP BY partition_day, id
), earlier_ledger AS (
    -- The default day: who is suppressed on it, and the two shards that its run writes.
    SELECT user_id FROM reported_users WHERE partition_day < '20240410'
), primary_shard AS (
    SELECT partition_day, click_id AS gclid, ts_us AS timestampMicros
    FROM touches ANTI JOIN earlier_ledger USING (user_id) WHERE partition_day = '20240410'
), ledger_shard AS (
    SELECT DISTINCT partition_day, user_id FROM primary_shard JOIN tracked ON gclid = click_id WHERE user_id IS NOT NULL
), signups AS (
    -- Whole histories, without a window.
    SELECT user_id, min(ts_us) AS signup_us, min(utc_date) AS signup_date FROM usable WHERE is_signup GROUP BY user_id
), later_publishes AS (
    SELECT * FROM usable JOIN signups USING (user_id) WHERE is_publish AND ts_us > signup_us
), goals AS (
    SELECT user_id, min(ts_us) AS reached_us
    FROM (SELECT user_id, ts_us FROM later_publishes
          WINDOW so_far AS (PARTITION BY user_id ORDER BY ts_us)
          QUALIFY count(event_date) OVER so_far >= 2 AND ts_us - min(ts_us) OVER so_far > 86400000000)
    GROUP BY user_id
), parsed_lines AS (
    -- Outbound lines with the tags of their file name and the values of their JSON object.
    SELECT line_id, nullif(tags.api, '') AS api, nullif(tags.env, '') AS env, nullif(tags.day, '') AS partition_day,
           tags.api = 'CM' AND tags.env = 'prod' AND tags.size = '4' AS is_regular, record IS NOT NULL AS is_object,
           record ->> 'gclid' AS gclid,
           CASE WHEN regexp_full_match(record ->> 'timestampMicros', '[0-9]{1,18}')
                     AND NOT regexp_matches(record, '"timestampMicros"\s*:\s*-0\s*[,}]')
                THEN TRY_CAST(record ->> 'timestampMicros' AS BIGINT) END AS timestampMicros
    FROM (SELECT line_id,
                 regexp_extract(file_name, '^outbound/API\[([A-Za-z]+)\]_config\[([A-Za-z]+)\]'
                                           || '_size\[([0-9]+(?:\.[0-9]+)?)\]_([0-9]{8})\.ndjson$',
                                ['api', 'env', 'size', 'day']) AS tags,
                 CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
          FROM outbound_lines)
), classified_lines AS (
    SELECT parsed_lines.*, cmAccountId, cmConfig.conversion.floodlightConfigurationId AS floodlightConfigurationId,
           cmConfig.conversion.floodlightActivityId AS floodlightActivityId, cmConfig.conversion.quantity AS quantity,
           CASE WHEN parsed_lines.api IS NULL THEN 'bad_name'
                WHEN upload_profiles.api IS NULL THEN 'unknown_profile'
                WHEN NOT is_object THEN 'bad_json'
                WHEN timestampMicros IS NULL THEN 'bad_time'
                WHEN gclid IS NULL OR gclid = '' THEN 'missing_id'
                ELSE 'ok' END AS status
    FROM parsed_lines LEFT JOIN upload_profiles USING (api, env)
), resolved_triggers AS (
    SELECT DISTINCT message_id, published_at, coalesce(partitionDay = '${yesterday}', false) AS is_relative,
           CASE WHEN is_relative
                THEN strftime(CAST(timezone(zones.name, published_at) AS DATE) - 1, '%Y%m%d')
                WHEN regexp_full_match(partitionDay, '[0-9]{8}') AND year(try_strptime(partitionDay, '%Y%m%d')) > 0
                THEN partitionDay END AS partition_day
    FROM run_triggers LEFT JOIN pg_timezone_names() zones ON zones.name = run_triggers.timezone
)

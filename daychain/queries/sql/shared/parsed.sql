-- Reads the payloads of $1 as of $2. DuckDB's parser also lets through repeated keys,
-- trailing commas and NaN, so it only agrees with the library on payloads without these.
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(val) THEN json_normalize(val)::JSON END AS doc FROM $1
),
versioned AS MATERIALIZED (
    SELECT *, doc ->> '$.version' AS sent_version, @integer(sent_version) AS version FROM documents
),
sections AS MATERIALIZED (
    SELECT *,
        doc ->> '$.lastPingDate' AS lastping,
        doc ->> '$.thisPingDate' AS thisping,
        doc ->> '$.geoCountry' AS country,
        @object(doc, '$.data.last') AS latest,
        @object(doc, '$.environments.current') AS mobile,
        IF(version = 3, mobile, doc) AS app_home,
        IF(version = 3, mobile, latest) AS environment,
        IF(version = 2, latest, NULL) AS desktop,
        @object(app_home, '$.geckoAppInfo') AS app,
        @object(environment, '$."org.example.sysinfo.sysinfo"') AS system_info,
        @object(desktop, '$."org.example.appSessions.current"') AS timings,
        map_entries((@object(environment, '$."org.example.addons.active"'))::MAP(VARCHAR, JSON))
            AS addon_entries,
        map_entries((@object(doc, '$.data.days'))::MAP(VARCHAR, JSON)) AS day_entries
    FROM versioned
),
fields AS MATERIALIZED (
    SELECT *,
        @date_code(lastping, $2) AS last_code,
        @date_code(thisping, $2) AS this_code,
        @garbled(lastping) OR @garbled(thisping) AS garbled_ping,
        @text_field(app, 'version') AS app_version,
        @text_field(app, 'updateChannel') AS channel,
        @text_field(app, 'os') AS os,
        @text_field(app, 'xpcomabi') AS xpcomabi,
        @text_field(app, 'platformBuildID') AS platform_build_id,
        @text_field(app, 'appBuildID') AS app_build_id,
        @integer_field(system_info, 'cpuCount', 0) AS cpus,
        @integer_field(system_info, 'memoryMB', 0) AS memory_in_mb,
        @text_field(system_info, 'architecture') AS arch,
        @integer_field(timings, 'startDay', -1) AS start_day,
        @integer_field(timings, 'activeTicks', -1) AS active_ticks,
        @integer_field(timings, 'totalTime', -1) AS total_time,
        @integer_field(timings, 'main', -1) AS main,
        @integer_field(timings, 'firstPaint', -1) AS first_paint,
        @integer_field(timings, 'sessionRestored', -1) AS session_restored,
        [a FOR a IN addon_entries IF a.key <> '_v'] AS installs,
        [{
            'key': d.key,
            'code': @date_code(d.key, $2),
            'garbled': @garbled(d.key),
            'content': (@object(d.value, '$'))::VARCHAR,
            'session': (@object(d.value, '$."org.example.appSessions.previous"'))::VARCHAR
        } FOR d IN day_entries] AS days
    FROM sections
),
parsed AS MATERIALIZED (
    SELECT *,
        len(days)::INTEGER AS ndays,
        list_sort([d FOR d IN days IF d.session <> '{}']) AS active_days,
        CASE WHEN coalesce(val, '') = '' THEN 'empty'
             WHEN version IS NULL THEN 'unreadable'
             WHEN version NOT IN (2, 3) THEN 'version'
             WHEN installs IS NULL THEN 'no_addons'
             WHEN len([a FOR a IN installs IF json_type(a.value) IS DISTINCT FROM 'OBJECT']) > 0
                 THEN 'bad_addon'
             WHEN garbled_ping THEN 'bad_ping'
             WHEN cpus IS NULL OR memory_in_mb IS NULL THEN 'bad_number' END AS reason,
        reason IS NULL AS wide_valid,
        coalesce(version = 2 AND latest IS NOT NULL AND days IS NOT NULL, false) AS has_history,
        has_history AND NOT garbled_ping AND len([
            d FOR d IN days IF d.garbled OR (d.content IS NULL AND d.code IS DISTINCT FROM -1)
        ]) = 0 AS dedup_valid,
        dedup_valid AND app IS NOT NULL AS lineage_valid,
        has_history AND len([d FOR d IN days IF d.content IS NULL]) = 0 AND (
            len(active_days) = 0 OR app IS NOT NULL AND list_count(
                [start_day, active_ticks, total_time, main, first_paint, session_restored]) = 6
        ) AS day_valid
    FROM fields
)

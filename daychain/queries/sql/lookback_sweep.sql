WITH @raw_parsed,
lookbacks AS (SELECT unnest([30, 60, 90, 180]) AS lookback_days),
anchors AS (
    SELECT lookback_days, [
        d.key || d.content FOR d IN active_days
        IF d.code >= 20130523 AND d.key >= (DATE '2014-03-06' - lookback_days)::VARCHAR
    ][1] AS anchor
    FROM (
        SELECT active_days, unnest([30, 60, 90, 180]) AS lookback_days
        FROM parsed WHERE lineage_valid
    )
),
sizes AS (SELECT lookback_days, anchor, count(*) AS n FROM anchors GROUP BY ALL)
SELECT lookback_days,
       coalesce(sum(n) FILTER (anchor IS NOT NULL), 0)::BIGINT AS anchored,
       coalesce(sum(n) FILTER (anchor IS NULL), 0)::BIGINT AS anchorless,
       count(anchor) AS histories,
       coalesce(max(n) FILTER (anchor IS NOT NULL), 0) AS largest_group
FROM lookbacks LEFT JOIN sizes USING (lookback_days) GROUP BY lookback_days

WITH @installs,
owned AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS reports
    FROM (SELECT DISTINCT id, name FROM installs)
),
pairs AS (
    SELECT a.name AS name_a, b.name AS name_b, count(*) AS together,
           a.reports AS reports_a, b.reports AS reports_b
    FROM owned a JOIN owned b ON a.id = b.id AND a.name < b.name
    GROUP BY ALL
)
SELECT *, together * (SELECT count(*) FROM valid_reports) / (reports_a * reports_b) AS lift
FROM pairs WHERE together >= 5

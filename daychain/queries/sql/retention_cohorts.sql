WITH @raw_histories,
heads AS (
    SELECT id, window_days, date_trunc('week', chosen_date::DATE)::DATE AS cohort_week
    FROM anchored WHERE place = 1
),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM heads GROUP BY ALL),
weeks AS (
    SELECT cohort_week, ((d.key::DATE - cohort_week) // 7)::INTEGER AS week_offset,
           count(DISTINCT id) AS active
    FROM (SELECT id, cohort_week, unnest(window_days) AS d FROM heads) GROUP BY ALL
)
SELECT *, active / cohort_size AS retention FROM weeks JOIN cohorts USING (cohort_week)

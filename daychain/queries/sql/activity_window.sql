WITH @raw_parsed,
@windowed('2014-01-15')
SELECT id, [d.key FOR d IN window_days] AS window_days, chosen_date, ndays, ndays_with_session_data,
       (len(active_days) - ndays_with_session_data)::INTEGER AS outside_days
FROM windowed WHERE dedup_valid

WITH @candidates,
dated AS (
    SELECT checksum, id, this_code, ndays_with_session_data FROM candidates
    WHERE this_code BETWEEN 20130523 AND 99991231
      AND try_strptime(this_code::VARCHAR, '%Y%m%d') IS NOT NULL
)
SELECT * FROM dated a
WHERE NOT EXISTS (
    FROM dated b
    WHERE b.checksum = a.checksum
      AND b.this_code >= a.this_code AND b.ndays_with_session_data >= a.ndays_with_session_data
      AND (b.this_code > a.this_code OR b.ndays_with_session_data > a.ndays_with_session_data
           OR b.id < a.id)
)

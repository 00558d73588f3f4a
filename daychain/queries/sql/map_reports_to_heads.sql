WITH @candidates
SELECT a.id, a.checksum, b.id AS head_id, a.id = b.id AS is_head,
       b.ndays_with_session_data - a.ndays_with_session_data AS days_behind
FROM candidates a
JOIN candidates b ON a.checksum = b.checksum AND starts_with(b.checksum_all, a.checksum_all)
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.place) = 1

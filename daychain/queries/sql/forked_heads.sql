WITH @candidates
SELECT * EXCLUDE (place),
       (row_number() OVER (PARTITION BY checksum ORDER BY place))::INTEGER AS head_rank
FROM candidates a
WHERE NOT EXISTS (
    FROM candidates b
    WHERE b.checksum = a.checksum AND b.place < a.place
      AND starts_with(b.checksum_all, a.checksum_all)
)
QUALIFY head_rank <= 3

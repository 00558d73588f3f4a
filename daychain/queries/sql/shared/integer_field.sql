CASE WHEN coalesce($1 ->> $2, '') = '' THEN $3
     WHEN regexp_full_match($1 ->> $2, '-?[0-9]+') THEN TRY_CAST($1 ->> $2 AS INTEGER) END

CASE WHEN $1 IS NULL OR NOT regexp_full_match($1, '(?s).{4}-..-..') THEN -1
     WHEN NOT regexp_full_match($1, '\d{4}-\d\d-\d\d') THEN NULL
     WHEN TRY_CAST(replace($1, '-', '') AS INTEGER) < 20130523 THEN 0
     WHEN $1 > strftime(DATE $2 + 2, '%Y-%m-%d') THEN 99999
     WHEN TRY_CAST($1 AS DATE) IS NOT NULL THEN TRY_CAST(replace($1, '-', '') AS INTEGER) END

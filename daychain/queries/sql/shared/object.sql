CASE WHEN json_type($1, $2) = 'OBJECT' THEN json_extract($1, $2) END

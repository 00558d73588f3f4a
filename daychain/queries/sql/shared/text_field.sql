coalesce(nullif($1 ->> $2, ''), 'UA')

WITH @full_export
SELECT id, coalesce(val, '') AS val FROM newest

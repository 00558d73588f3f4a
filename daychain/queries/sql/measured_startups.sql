-- The reports that the start-up model learns from or predicts for.
WITH @raw_parsed
SELECT id, this_code >= 20140212 AS is_later,
       first_paint, cpus, memory_in_mb, len(installs) AS addons
FROM parsed
WHERE wide_valid AND version = 2 AND this_code >= 20130523
  AND cpus > 0 AND memory_in_mb > 0 AND first_paint > 0

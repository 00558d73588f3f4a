WITH @text_export
SELECT id, ts_ms, val FROM newest

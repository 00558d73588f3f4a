WITH @text_export
SELECT id, val FROM exported

WITH @full_export,
@lineage_rows(newest)
SELECT * FROM lineage_rows WHERE chosen_date <> ''
QUALIFY row_number() OVER (PARTITION BY checksum ORDER BY ndays_with_session_data DESC, id) = 1

thisping DESC NULLS LAST, ndays_with_session_data DESC, total_time DESC, id

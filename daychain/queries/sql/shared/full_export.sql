@newest(ts_ms >= 0 AND ts_ms < 1394064000000)

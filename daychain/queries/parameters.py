"""Run dates and limits for the predefined queries."""

from datetime import date

from daychain.functions.dates import Lookback, midnight_ms
from daychain.sources.files import MIB

# Processing date of the full export, which contains all uploads before this date.
FULL_EXPORT_DAY = date(2014, 3, 6)
FULL_EXPORT_RANGE = (0, midnight_ms(FULL_EXPORT_DAY))
FULL_EXPORT_LOOKBACK = Lookback(start_date=FULL_EXPORT_DAY, as_of=FULL_EXPORT_DAY)

# The text export covers one two-week slice and is processed the following day.
SLICE_START = date(2014, 1, 1)
SLICE_DAYS = 14
TEXT_EXPORT_DAY = date(2014, 1, 15)
TEXT_EXPORT_RANGE = (midnight_ms(SLICE_START), midnight_ms(TEXT_EXPORT_DAY))
TEXT_EXPORT_LOOKBACK = Lookback(start_date=TEXT_EXPORT_DAY, as_of=TEXT_EXPORT_DAY)

# Maximum uncompressed size of each exported text file.
MAX_FILE_BYTES = 8 * MIB

# Stored results and models are built from data before this cutoff; the rest is the new batch.
NEW_BATCH_DAY = date(2014, 2, 12)

# Maximum delay, in days, between an upload's timestamp and its arrival in the store.
MAX_DAYS_LATE = 20

"""Declared schemas of the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()

PLATFORM_COLUMNS = ("app_version", "channel", "os", "xpcomabi")
APP_COLUMNS = (*PLATFORM_COLUMNS, "platform_build_id", "app_build_id")
TIMING_COLUMNS = (
    "start_day",
    "active_ticks",
    "total_time",
    "main",
    "first_paint",
    "session_restored",
)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw uploads in the key/value store: a later cell overwrites an earlier one with the same id.
CELLS = schema_of(id=STRING, ts_ms=BIGINT, val=STRING)

# One JSON payload per report id.
REPORTS = schema_of(id=STRING, val=STRING)

# Unparsed lines of a text export.
LINES = schema_of(raw_line=STRING)

# One typed row per report, for counting platforms and add-ons.
WIDE = schema_of(
    id=STRING,
    valid=BOOLEAN,
    version=INT,
    last_code=INT,
    this_code=INT,
    **dict.fromkeys(PLATFORM_COLUMNS, STRING),
    addons=ArrayType(MapType(STRING, STRING)),
    cpus=INT,
    memory_in_mb=INT,
    arch=STRING,
)

# One row per report with its payload and the fields used to deduplicate resubmissions.
DEDUP = schema_of(
    id=STRING,
    valid=BOOLEAN,
    version=INT,
    last_code=INT,
    this_code=INT,
    **dict.fromkeys(PLATFORM_COLUMNS, STRING),
    checksum=STRING,
    chosen_date=STRING,
    ndays=INT,
    val=STRING,
)

# One row per report with the hash of its first active day and the chain of its later days.
LINEAGE = schema_of(
    id=STRING,
    valid=BOOLEAN,
    version=INT,
    last_code=INT,
    this_code=INT,
    **dict.fromkeys(APP_COLUMNS, STRING),
    checksum=STRING,
    checksum_all=STRING,
    chosen_date=STRING,
    ndays=INT,
    ndays_with_session_data=INT,
    country=STRING,
)

# One row per report and active day; checksum is the only day-level column.
DAYS = schema_of(
    id=STRING,
    valid=BOOLEAN,
    version=INT,
    lastping=STRING,
    thisping=STRING,
    **dict.fromkeys(APP_COLUMNS, STRING),
    checksum=STRING,
    ndays=INT,
    ndays_with_session_data=INT,
    country=STRING,
    **dict.fromkeys(TIMING_COLUMNS, INT),
)

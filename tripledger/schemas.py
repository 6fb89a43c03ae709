"""The trip line format and the fixed schemas of the stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The JSON fields of a trip line and of each of its legs, mapped to their expected value types.
TRIP_MEMBERS = {
    "job_id": "id",
    "driver_id": "id",
    "start_time": "time",
    "start_state": "state",
    "start_coordinate": "coordinate",
    "end_time": "time",
    "end_state": "state",
    "end_coordinate": "coordinate",
}
LEG_MEMBERS = {
    "arrive_time": "time",
    "type": "type",
    "leave_time": "time",
    "coordinate": "coordinate",
}

# Allowed values for a truck's cargo state and for the type of work at a stop.
CARGO_STATES = ("LOADED", "UNLOADED")
LEG_TYPES = ("LOAD", "UNLOAD")

# Maximum number of legs per trip, and maximum length of a stored string in characters.
MAX_LEGS = 20
MAX_TEXT_LENGTH = 255

# Sentinel ``end_leg_id`` for a segment that arrives at the end of its job rather than at a stop.
END_OF_JOB = 999


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INCOMING_LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    landed_at=TimestampNTZType(),
    line=StringType(),
)

JOBS_SCHEMA = _build_schema(
    job_id=StringType(),
    driver_id=StringType(),
    start_time=TimestampNTZType(),
    start_state=StringType(),
    start_xcoord=DoubleType(),
    start_ycoord=DoubleType(),
    end_time=TimestampNTZType(),
    end_state=StringType(),
    end_xcoord=DoubleType(),
    end_ycoord=DoubleType(),
)

LEGS_SCHEMA = _build_schema(
    leg_id=StringType(),
    job_id=StringType(),
    leg=IntegerType(),
    arrive_time=TimestampNTZType(),
    leave_time=TimestampNTZType(),
    type=StringType(),
    xcoord=DoubleType(),
    ycoord=DoubleType(),
)

PRIMARY_KEYS = {"jobs": "job_id", "legs": "leg_id"}

# Shared by the good and bad archives. ``file_name`` and ``error_type`` are null for rows archived without them.
ARCHIVE_SCHEMA = _build_schema(
    run_date=DateType(),
    line=StringType(),
    file_name=StringType(),
    error_type=StringType(),
)

QUARANTINE_SCHEMA = _build_schema(
    batch=StringType(),
    line_id=LongType(),
    file_name=StringType(),
    job_id=StringType(),
    reason=StringType(),
    line=StringType(),
)

# The outcome of each attempt to repair a quarantined line.
REPAIRS_SCHEMA = _build_schema(
    line_id=LongType(),
    outcome=StringType(),
    job_id=StringType(),
    repaired_line=StringType(),
    job_added=BooleanType(),
    legs_added=LongType(),
    file_name=StringType(),
    line=StringType(),
)

LOAD_REPORTS_SCHEMA = _build_schema(
    batch=StringType(),
    run_date=DateType(),
    num_lines=LongType(),
    num_bad=LongType(),
    num_unloadable=LongType(),
    num_known=LongType(),
    num_duplicate=LongType(),
    num_added=LongType(),
    legs_added=LongType(),
)

FILE_REPORTS_SCHEMA = _build_schema(
    batch=StringType(),
    file_name=StringType(),
    num_good=LongType(),
    num_bad=LongType(),
    jobs_added=LongType(),
    legs_added=LongType(),
)

DRIVER_TOTALS_SCHEMA = _build_schema(
    driver_id=StringType(),
    sdate=DateType(),
    num_jobs=LongType(),
    num_stops=LongType(),
    work_seconds=DoubleType(),
)

# Per-job index of the rows stored in the trip tables. Bit k of ``leg_mask`` represents leg k.
JOB_INDEX_SCHEMA = _build_schema(
    job_id=StringType(),
    has_job=BooleanType(),
    leg_mask=IntegerType(),
    driver_id=StringType(),
    sdate=DateType(),
    work_seconds=DoubleType(),
)

TABLE_SCHEMAS = {
    "jobs": JOBS_SCHEMA,
    "legs": LEGS_SCHEMA,
    "good_archive": ARCHIVE_SCHEMA,
    "bad_archive": ARCHIVE_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "repairs": REPAIRS_SCHEMA,
    "file_reports": FILE_REPORTS_SCHEMA,
    "load_reports": LOAD_REPORTS_SCHEMA,
}

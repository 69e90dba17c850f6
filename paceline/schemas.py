"""Key columns and explicit schemas for input and output tables.

An explicit schema avoids the file reads needed for schema inference, and keeps column types
independent of which file Spark samples.
"""

ATHLETE_KEY = ["athlete_id"]
ACTIVITY_KEY = ["athlete_id", "activity_id"]
BLOCK_KEY = ["athlete_id", "activity_id", "interval_id"]
DAY_KEY = ["athlete_id", "date"]
DECODED_FILE_KEY = ["athlete_id", "source_file"]

ENTRIES_TYPE = "array<struct<name: string, value: string>>"

ACTIVITY_FILES = """
    file_id bigint, athlete_id bigint, path string, uploaded_at timestamp, content binary
"""

FILE_MESSAGES = f"""
    athlete_id bigint, source_file string, message_seq bigint, message_name string,
    entries {ENTRIES_TYPE}
"""

FILE_SUMMARIES = """
    athlete_id bigint, activity_id string, file_id bigint, source_file string,
    start_time timestamp, avg_temperature int, unknown_110 string, total_distance double,
    total_ascent int, avg_speed double, avg_power int, normalized_power int, max_power int,
    threshold_power int, avg_cadence int, avg_heart_rate int, max_heart_rate int,
    manufacturer string, unknown_0 double, unknown_1 int, unknown_11 int
"""

FILE_SAMPLES = """
    athlete_id bigint, activity_id string, seq bigint, ts timestamp, power double,
    heart_rate double, cadence double, temperature double, has_hr boolean, source_file string
"""

UPLOADS = """
    upload_id bigint, athlete_id bigint, activity_id string, source_file string,
    uploaded_at timestamp, start_time timestamp, avg_temperature int, unknown_110 string,
    total_distance double, total_ascent int, avg_speed double, avg_power int,
    normalized_power int, max_power int, threshold_power int, avg_cadence int,
    avg_heart_rate int, max_heart_rate int, manufacturer string, unknown_0 double,
    unknown_1 int, unknown_11 int, stored_load double
"""

SAMPLES = f"""
    athlete_id bigint, activity_id string, seq bigint, ts timestamp, power double,
    heart_rate double, cadence double, has_hr boolean, source_file string, extras {ENTRIES_TYPE}
"""

RIDE_BLOCKS = """
    athlete_id bigint, activity_id string, interval_id bigint, status int, start_time timestamp,
    duration bigint, rest bigint, cadence double, avg_hr double, avg_power double,
    np_power double, decoupling double, ftp int
"""

FOREST_NODES = """
    tree_no int, slot int, feature string, split_at double, cover bigint, prediction double,
    impurity double
"""

INTERVAL_RULES = """
    priority bigint, interval_label string, intensity_min double, intensity_max double,
    duration_min double, duration_max double, rest_min double, rest_max double,
    cadence_min double, cadence_max double
"""

ACTIVITY_TYPES = (
    "activity_type string, activity_cat string, outdoor boolean, indoor boolean"
)

MONTH_TEMPERATURES = "month_no bigint, temperature int"

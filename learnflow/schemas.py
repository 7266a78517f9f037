"""Data contracts shared by the school's systems: topic names, log formats and table schemas."""

EXERCISE_TOPIC = "qz_log"
PAGE_TOPIC = "page_topic"
VIDEO_TOPIC = "course_learn"
REGISTRATION_TOPIC = "register_topic"

MASTERY_GROUP = "qz_point_group"
PAGE_GROUP = "page_groupid"
LANDING_GROUP = "raw_groupid"
REGISTRATION_GROUP = "register_group"

# Fields of a tab-separated exercise log line, in order.
EXERCISE_FIELDS = (
    "userid",
    "courseid",
    "pointid",
    "questionid",
    "istrue",
    "createtime",
)

# JSON keys of a page log line.
VISITOR_FIELDS = ("uid", "app_id", "device_id", "ip")
ROUTE_FIELDS = ("last_page_id", "page_id", "next_page_id")
PAGE_FIELDS = (*VISITOR_FIELDS, *ROUTE_FIELDS)

# JSON keys of a video log line, mapped to their required data types.
VIDEO_FIELDS = {
    "userId": "int",
    "cwareId": "int",
    "videoId": "int",
    "chapterId": "int",
    "edutypeId": "int",
    "subjectId": "int",
    "sourceType": "string",
    "speed": "int",
    "ts": "bigint",
    "te": "bigint",
    "ps": "int",
    "pe": "int",
}
PLAY_COLUMNS = tuple(key.lower() for key in VIDEO_FIELDS)

# Composite key columns.
POSITION_KEY = ("partition_id", "msg_offset")
POINT_KEY = ("courseid", "pointid")
QUESTION_KEY = (*POINT_KEY, "questionid")
LEARNER_POINT_KEY = ("userid", *POINT_KEY)
OFFSET_KEY = ("groupid", "topic", "partition_id")

RECORD_DDL = (
    "partition_id bigint, msg_offset bigint, arrived_at timestamp_ntz, "
    "msg_key string, msg_value string"
)
LOG_LINE_DDL = "file_name string, line string"
LEARNER_POINT_DDL = "userid bigint, courseid bigint, pointid bigint"
MASTERY_DDL = "qz_sum bigint, qz_count bigint, qz_istrue bigint, correct_rate double, mastery_rate double"

# Input table schemas. Each table is stored as ``<name>.parquet`` in the data directory.
INPUT_TABLES = {
    "qz_log": RECORD_DDL,
    "page_log": RECORD_DDL,
    "course_learn_log": LOG_LINE_DDL,
    "register_log": LOG_LINE_DDL,
    "ip_range": "lo bigint, hi bigint, region string",
    "qz_point_history": (
        f"{LEARNER_POINT_DDL}, questionids string, createtime string, updatetime string"
    ),
    "qz_point_detail": (
        f"{LEARNER_POINT_DDL}, {MASTERY_DDL}, createtime string, updatetime string"
    ),
    "page_jump_rate": (
        "page_id bigint, last_page_id bigint, next_page_id bigint, num bigint, jump_rate string"
    ),
    "tmp_city_num_detail": "province string, num bigint",
    "offset_manager": "groupid string, topic string, partition_id bigint, until_offset bigint",
    "documents": "doc_id bigint, text string",
}

# Maps each topic to the table that stores its records.
TOPIC_TABLES = {EXERCISE_TOPIC: "qz_log", PAGE_TOPIC: "page_log"}

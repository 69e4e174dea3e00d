"""Source table schemas. Exported fields are read as strings and cast in staging."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of the four exports, in file order.
LEARNER_FIELDS = (
    "learner_id",
    "first_name",
    "last_name",
    "cohort",
    "matriculation_year",
    "email",
    "status",
)
PERSONAL_FIELDS = ("first_name", "last_name", "email")
SESSION_FIELDS = ("session_id", "session_title", "block", "delivery_date", "modality")
LINK_FIELDS = ("session_id", "competency_domain")
EVENT_FIELDS = (
    "event_id",
    "learner_id",
    "session_id",
    "instrument",
    "score",
    "max_score",
    "assessment_date",
)

# Sort keys for the changes to an event or learner: timestamp, then ID as the tiebreaker.
CORRECTION_ORDER = ("changed_at", "change_id")
UPDATE_ORDER = ("changed_at", "update_id")

UPLOAD_TABLES = ("assessment_uploads", "mailed_uploads")


def _schema(string_fields: tuple[str, ...], **leading_fields: DataType) -> StructType:
    field_types = {**leading_fields, **dict.fromkeys(string_fields, StringType())}
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


RAW_SCHEMAS = {
    "raw_learners": _schema(LEARNER_FIELDS),
    "raw_curricular_experiences": _schema(SESSION_FIELDS),
    "raw_competency_crosswalk": _schema(LINK_FIELDS),
    "raw_assessment_events": _schema(EVENT_FIELDS),
}

SCHEMAS = {
    **RAW_SCHEMAS,
    "assessment_corrections": _schema(
        EVENT_FIELDS,
        change_id=LongType(),
        changed_at=TimestampNTZType(),
        is_void=BooleanType(),
    ),
    "roster_updates": _schema(
        LEARNER_FIELDS, update_id=LongType(), changed_at=TimestampNTZType()
    ),
    **dict.fromkeys(
        UPLOAD_TABLES,
        _schema(
            ("file_name", "content"),
            upload_id=LongType(),
            uploaded_at=TimestampNTZType(),
        ),
    ),
}

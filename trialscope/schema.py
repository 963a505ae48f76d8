"""Columns of the registry export and of its typed form."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The text columns of one exported trial record, in file order.
TEXT_COLUMNS = [
    "trial_id",
    "study_title",
    "study_status",
    "brief_summary",
    "conditions",
    "interventions",
    "sponsor",
    "collaborators",
    "sex",
    "age",
    "phases",
    "enrollment",
    "funder_type",
    "study_type",
    "start_date",
    "primary_completion_date",
    "completion_date",
    "first_posted",
    "last_update_posted",
    "locations",
]

EXPORT_SCHEMA = StructType(
    [StructField(c, StringType()) for c in TEXT_COLUMNS]
    + [StructField("file_id", LongType()), StructField("exported_at", TimestampNTZType())]
)
EXPORT_COLUMNS = EXPORT_SCHEMA.fieldNames()

# Raw date columns; only the start and completion dates are typed.
DATE_TEXT_COLUMNS = [
    "start_date",
    "primary_completion_date",
    "completion_date",
    "first_posted",
    "last_update_posted",
]
TYPED_DATE_COLUMNS = ["start_date", "completion_date"]
TYPED_INT_COLUMNS = ["enrollment"]

TYPED_SCHEMA = StructType(
    [
        StructField(
            f.name,
            IntegerType()
            if f.name in TYPED_INT_COLUMNS
            else DateType()
            if f.name in TYPED_DATE_COLUMNS
            else f.dataType,
        )
        for f in EXPORT_SCHEMA.fields
    ]
)

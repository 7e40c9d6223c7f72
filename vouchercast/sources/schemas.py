"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import NumericType, StructField, StructType

from vouchercast.layout import ACTIVITY_FEATURES, LABELS

RECEIPT_KEY_DDL = (
    "userid bigint, promotionid_received bigint, voucher_code_received string, "
    "voucher_received_time bigint"
)
_RECEIPT_DDL = f"{RECEIPT_KEY_DDL}, voucher_received_date string"

TABLE_DDLS = {
    "training_receipts": ", ".join([_RECEIPT_DDL, *(f"{name} int" for name in LABELS)]),
    "scoring_receipts": _RECEIPT_DDL,
    "user_profiles": (
        "userid bigint, registration_time string, is_seller int, gender int, birthday string, "
        "phone_verified int, email_verified int"
    ),
    "voucher_mechanics": "promotionid_received bigint, discount int, max_value double",
    "receipt_activity": ", ".join(
        [RECEIPT_KEY_DDL, *(f"{name} int" for name in ACTIVITY_FEATURES)]
    ),
    "order_history": (
        "orderid bigint, userid bigint, shopid bigint, order_time timestamp_ntz, "
        "total_price decimal(18,2), voucher_code_used string, promotionid_used bigint, "
        "loaded_at timestamp_ntz"
    ),
    "view_logs": (
        "userid bigint, lag_days int, activity_date string, event_name string, "
        "event_count bigint, loaded_at timestamp_ntz"
    ),
    "events": "user_id bigint, ts timestamp_ntz, event_type string",
    "pretrained_trees": (
        "tree_name string, target_name string, nodes array<struct<feature: int, "
        "threshold: double, left_child: int, right_child: int, probability: double>>"
    ),
    "pretrained_layers": (
        "layer_name string, model_family string, target_name string, layer_no int, inputs int, "
        "units int, kernel array<double>, recurrent_kernel array<double>, bias array<double>"
    ),
}

# The tables that arrive as one CSV export each. The view logs arrive as one export per lag.
EXPORTED_TABLES = [
    "training_receipts",
    "scoring_receipts",
    "user_profiles",
    "voucher_mechanics",
    "receipt_activity",
    "order_history",
]

# The load timestamp is only required when replaying historical batches.
OPTIONAL_COLUMN = "loaded_at"

# Ingested logs store activity_date as a date rather than a string.
_ALTERNATIVE_TYPES = {OPTIONAL_COLUMN: "missing", "activity_date": "date"}


class SchemaMismatchError(ValueError):
    """Raised when an input does not match its declared schema."""


def get_table_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(TABLE_DDLS[table])


def is_numeric(field: StructField) -> bool:
    """Return whether a field has a numeric type."""
    return isinstance(field.dataType, NumericType)


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise if ``actual_schema`` is missing a required column or has a type mismatch."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in get_table_schema(table):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name, "missing")
        if actual not in (expected, _ALTERNATIVE_TYPES.get(field.name)):
            errors.append(f"{field.name} should be {expected} but is {actual}")
    if errors:
        raise SchemaMismatchError(f"{table}: {'; '.join(errors)}")

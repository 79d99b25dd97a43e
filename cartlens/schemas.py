"""Schemas and categorical codes of the marketplace tables.

The tables are unconstrained exports: all columns are nullable, and rows and keys may be duplicated.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Values of action_type.
CLICK, CART, PURCHASE, FAVOURITE = 0, 1, 2, 3

# Sentinel values for unknown age_range and gender.
UNKNOWN_AGE, UNKNOWN_GENDER = 0, 2

# The annual sale on 11 November, in the log's date format (MMdd).
SALE_DAY = "1111"

PAIR = ("user_id", "merchant_id")

# The repeat-buyer model's inputs, in feature vector order.
PROFILE_FEATURES = ("age_range", "gender")
ACTIVITY_FEATURES = (
    "total_logs",
    "unique_item_ids",
    "categories",
    "browse_days",
    "one_clicks",
    "shopping_carts",
    "purchase_times",
    "favourite_times",
)
FEATURES = PROFILE_FEATURES + ACTIVITY_FEATURES


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base`` followed by the given nullable columns."""
    schema = StructType(list(base or []))
    for name, data_type in columns.items():
        schema.add(name, data_type)
    return schema


USER_LOG = build_schema(
    user_id=LongType(),
    item_id=LongType(),
    cat_id=LongType(),
    seller_id=LongType(),
    brand_id=LongType(),
    time_stamp=StringType(),
    action_type=IntegerType(),
)
USER_INFO = build_schema(
    user_id=LongType(), age_range=IntegerType(), gender=IntegerType()
)
SKIP_USERS = build_schema(user_id=LongType())

PAIRS = build_schema(row_id=LongType(), user_id=LongType(), merchant_id=LongType())
LABELLED_PAIRS = build_schema(PAIRS, label=IntegerType())
FEATURE_TABLE = build_schema(LABELLED_PAIRS, **dict.fromkeys(FEATURES, DoubleType()))

TEXT_LINES = build_schema(raw_line=StringType())
DELIVERED_LINES = build_schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)
FILE_NAMES = build_schema(file_name=StringType())

"""Record schemas. Message and CSV fields use mixed case; DataFrame columns use lower case."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases` followed by `fields`, all nullable."""
    inherited = [(field.name, field.dataType) for base in bases for field in base]
    return StructType(
        [StructField(name, dtype) for name, dtype in [*inherited, *fields.items()]]
    )


MESSAGE = build_schema(message_id=LONG, received_at=TIME, payload=TEXT)

# The fields of an incoming payment message, in wire order.
RAW_PAYMENT = build_schema(
    Transaction_ID=TEXT,
    User_ID=TEXT,
    Transaction_Amount=DOUBLE,
    Transaction_Type=TEXT,
    Timestamp=TEXT,
    Account_Balance=DOUBLE,
    Device_Type=TEXT,
    Location=TEXT,
    Merchant_Category=TEXT,
    Card_Type=TEXT,
    Card_Age=INT,
    Transaction_Distance=DOUBLE,
    Authentication_Method=TEXT,
    Risk_Score=DOUBLE,
    Is_Weekend=INT,
)

# The fields of a labelled CSV line, in file order.
TRAINING_RECORD = build_schema(
    RAW_PAYMENT,
    Avg_Transaction_Amount_10m=DOUBLE,
    Failed_Transaction_Count_10m=INT,
    Fraud_Label=INT,
)

# The fields of a scored message, in wire order.
SCORED_PAYMENT = build_schema(
    Transaction_ID=TEXT,
    User_ID=TEXT,
    Transaction_Amount=DOUBLE,
    Transaction_Type=TEXT,
    event_time=TEXT,
    fraud_flag=INT,
    fraud_score=DOUBLE,
    Avg_Transaction_Amount_10m=DOUBLE,
    Failed_Transaction_Count_10m=INT,
    Account_Balance=DOUBLE,
    Device_Type=TEXT,
    Location=TEXT,
    Merchant_Category=TEXT,
    Risk_Score=DOUBLE,
)

# A decoded payment.
PAYMENT = build_schema(
    transaction_id=TEXT,
    user_id=TEXT,
    transaction_amount=DOUBLE,
    transaction_type=TEXT,
    event_time=TIME,
    account_balance=DOUBLE,
    device_type=TEXT,
    location=TEXT,
    merchant_category=TEXT,
    card_type=TEXT,
    card_age=INT,
    transaction_distance=DOUBLE,
    authentication_method=TEXT,
    risk_score=DOUBLE,
    is_weekend=INT,
)

# The scored payment columns persisted in the alert and transaction stores.
ALERT = build_schema(
    transaction_id=TEXT,
    user_id=TEXT,
    transaction_amount=DOUBLE,
    transaction_type=TEXT,
    event_time=TIME,
    fraud_flag=INT,
    fraud_score=DOUBLE,
    location=TEXT,
)
TRANSACTION = build_schema(
    ALERT,
    device_type=TEXT,
    merchant_category=TEXT,
    account_balance=DOUBLE,
    risk_score=DOUBLE,
    avg_transaction_amount_10m=DOUBLE,
    failed_transaction_count_10m=INT,
)

# Label and feature columns, in the order the model expects.
LABEL = "fraud_label"
NUMERIC_FEATURES = (
    "transaction_amount",
    "account_balance",
    "transaction_distance",
    "risk_score",
    "card_age",
    "is_weekend",
)
ROLLING_FEATURES = ("avg_transaction_amount_10m", "failed_transaction_count_10m")
CATEGORICAL_FEATURES = (
    "transaction_type",
    "device_type",
    "location",
    "merchant_category",
    "card_type",
    "authentication_method",
)
FEATURE_SETS = {
    "five": tuple(name for name in NUMERIC_FEATURES if name != "risk_score"),
    "six": NUMERIC_FEATURES,
    "eight": NUMERIC_FEATURES + ROLLING_FEATURES,
}

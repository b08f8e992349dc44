"""The credit-account data model: column names, types, codes and bands.

Only this module and the modules under ``riskloom.plans`` know the account
layout. Operators are generic over column names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The six statement months, newest first, as they appear in the export.
MONTHS = ["sep", "aug", "jul", "jun", "may", "apr"]

# Stored names of the account export, in export order.
RAW_PAY_STATUS = ["pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6"]
RAW_BILLS = [f"bill_amt{i}" for i in range(1, 7)]
RAW_PAYMENTS = [f"pay_amt{i}" for i in range(1, 7)]
RAW_LABEL = "default_payment_next_month"
RAW_COLUMNS = (
    ["id", "limit_bal", "sex", "education", "marriage", "age"]
    + RAW_PAY_STATUS
    + RAW_BILLS
    + RAW_PAYMENTS
    + [RAW_LABEL]
)

# Readable, month-based names bound to the same positions.
PAY_STATUS = [f"pay_{m}" for m in MONTHS]
BILLS = [f"bill_amt_{m}" for m in MONTHS]
PAYMENTS = [f"pay_amt_{m}" for m in MONTHS]
LABEL = "def_pay"
COLUMNS = (
    ["id", "limit_bal", "sex", "education", "marriage", "age"]
    + PAY_STATUS
    + BILLS
    + PAYMENTS
    + [LABEL]
)

# Columns holding doubles; every other account column is a bigint.
DOUBLE_COLUMNS = {"limit_bal"} | set(BILLS) | set(PAYMENTS)
RAW_DOUBLE_COLUMNS = {"limit_bal"} | set(RAW_BILLS) | set(RAW_PAYMENTS)


def account_schema(names: list[str] = COLUMNS, doubles: set[str] = DOUBLE_COLUMNS) -> T.StructType:
    """Declared schema of an account table under the given column names."""
    return T.StructType(
        [
            T.StructField(n, T.DoubleType() if n in doubles else T.LongType(), True)
            for n in names
        ]
    )


RAW_SCHEMA = account_schema(RAW_COLUMNS, RAW_DOUBLE_COLUMNS)
SCHEMA = account_schema()

# Age bands: right-closed intervals (lo, hi] with these edges and labels.
AGE_EDGES = [0, 20, 30, 40, 50, 60, 70, float("inf")]
AGE_LABELS = ["0-20", "21-30", "31-40", "41-50", "51-60", "61-70", "71+"]

# Code 0 means "unknown" for these columns and removes the row in cleaning.
UNKNOWN_CODES = {"education": [0], "marriage": [0]}

# Sex code 1 is male; every other code is reported as female.
SEX_LABELS = {1: "male"}
SEX_DEFAULT_LABEL = "female"

# Model inputs, in order: the 23 predictors, the two totals and the age-band rank.
FEATURES = COLUMNS[1:-1] + ["total_bill", "total_pay", "age_group_index"]

# Coded columns of the raw export and the code set each is checked against.
CODED_COLUMNS = {
    "sex": "sex",
    "education": "education",
    "marriage": "marriage",
    **{c: "pay_status" for c in RAW_PAY_STATUS},
}

# Seed of the keyed split and share of training rows out of 10,000 hash buckets.
SPLIT_SEED = 123
SPLIT_TRAIN_BUCKETS = 8000

# Snapshot columns of the change feed, in stored order (the export minus its id).
SNAPSHOT_COLUMNS = RAW_COLUMNS[1:]

# The change feed: event identity and times, then a full snapshot in export order.
UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType(), True),
        T.StructField("account_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("ingest_time", T.TimestampType(), True),
    ]
    + RAW_SCHEMA.fields[1:]
)


def change_log_schema() -> T.StructType:
    """Rows of the change log kept by the streaming upsert: the latest event per touched account."""
    head = [
        T.StructField("account_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("change_id", T.LongType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
    return T.StructType(head + RAW_SCHEMA.fields[1:])


# Landed CSV lines: one row per physical line of a landed file copy.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
    ]
)

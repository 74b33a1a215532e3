"""Declared schemas and column lists of the credit-decision tables.

Every reader in the library passes one of these schemas, so no job depends on
type inference and a file with a drifted type fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Application columns other than the key, in table order.
APPLICATION_ATTRIBUTES = [
    ("code_gender", T.StringType()),
    ("flag_own_car", T.StringType()),
    ("flag_own_realty", T.StringType()),
    ("cnt_children", T.IntegerType()),
    ("amt_income_total", T.DoubleType()),
    ("name_income_type", T.StringType()),
    ("name_education_type", T.StringType()),
    ("name_family_status", T.StringType()),
    ("name_housing_type", T.StringType()),
    ("days_birth", T.IntegerType()),
    ("days_employed", T.IntegerType()),
    ("flag_mobil", T.IntegerType()),
    ("flag_work_phone", T.IntegerType()),
    ("flag_phone", T.IntegerType()),
    ("flag_email", T.IntegerType()),
    ("occupation_type", T.StringType()),
    ("cnt_fam_members", T.DoubleType()),
]
APPLICATION_COLUMNS = ["id"] + [name for name, _ in APPLICATION_ATTRIBUTES]

APPLICATION_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in APPLICATION_ATTRIBUTES]
)

CREDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("months_balance", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

# The repayment history as it was loaded.
HISTORY_LOADS_SCHEMA = T.StructType([*CREDIT_SCHEMA.fields, T.StructField("loaded_at", T.TimestampType())])

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The scoring input as logged: the 21 request fields in lower case.
REQUEST_FIELDS = (
    [T.StructField("id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in APPLICATION_ATTRIBUTES]
    + [
        T.StructField("months_balance", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("mode_status", T.StringType()),
    ]
)
INPUT_DATA_SCHEMA = T.StructType(REQUEST_FIELDS)

DECISION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("input_data", INPUT_DATA_SCHEMA),
        T.StructField("prediction", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "application_record": APPLICATION_SCHEMA,
    "credit_record": CREDIT_SCHEMA,
    "scoring_requests": REQUEST_SCHEMA,
    "decision_log": DECISION_LOG_SCHEMA,
    "history_loads": HISTORY_LOADS_SCHEMA,
}

# The six model inputs, in feature-vector order.
CORE_FEATURES = [
    "income_per_fam_member",
    "amt_income_total",
    "years_employed",
    "age",
    "credit_history_length",
    "recent_activity",
]

# Short names used for generated degree-2 terms, in core feature order.
CORE_SHORT_NAMES = ["ipm", "inc", "yemp", "age", "chl", "rec"]

# Categorical application columns that receive integer codes.
CATEGORICAL_COLUMNS = [
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
]
ORDINAL_COLUMNS = ["code_gender", "flag_own_car", "flag_own_realty"]
NOMINAL_COLUMNS = [
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
]

# Repayment status codes: days-past-due bands, paid off, and no loan that month.
OVERDUE_CODES = ["0", "1", "2", "3", "4", "5"]
PAID_CODE = "C"
NO_LOAN_CODE = "X"
VALID_STATUS_CODES = OVERDUE_CODES + [PAID_CODE, NO_LOAN_CODE]

# JSON keys of a scoring request, mapped to their lower-case column names.
REQUEST_JSON_KEYS = (
    ["ID"]
    + [name.upper() for name, _ in APPLICATION_ATTRIBUTES]
    + ["MONTHS_BALANCE", "STATUS", "mode_status"]
)

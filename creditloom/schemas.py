"""Explicit schemas for the source tables, stage files and warehouse. No schema is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from creditloom.domain import ALTERNATIVE_SIGNALS, SCALED_FEATURES

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
TIMESTAMP = TimestampType()

# Unlike floating-point sums, decimal sums do not depend on row order.
EXACT_DECIMAL = DecimalType(38, 15)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def types_of(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of column names to data types, as accepted by ``schema_of``."""
    return {field.name: field.dataType for field in schema}


# Stage files: each stage appends its columns to those of the previous stage.

READING = schema_of(
    age=INT,
    location=TEXT,
    employment_type=TEXT,
    borrower_type=TEXT,
    credit_score=DOUBLE,
    traditional_payment_history_pct=DOUBLE,
    credit_inquiries=DOUBLE,
    utility_on_time_pct=DOUBLE,
    rent_avg_days_late=DOUBLE,
    mobile_disconnects=INT,
    avg_bank_balance=DOUBLE,
    overdraft_events=INT,
    job_tenure_months=DOUBLE,
    monthly_income=DOUBLE,
    income_fluctuation_pct=DOUBLE,
    existing_debt=DOUBLE,
)

SIGNALS = schema_of(borrower_id=TEXT, **types_of(READING), is_default=INT)

FEATURES = schema_of(
    **(types_of(SIGNALS) | dict.fromkeys(SCALED_FEATURES, DOUBLE)),
    is_gig_worker=INT,
    payment_reliability_score=DOUBLE,
)

ASSESSMENTS = schema_of(
    **types_of(FEATURES), risk_probability=DOUBLE, risk_category=TEXT
)

# Source tables: the lender's raw data.

RISK_SCORES = schema_of(
    borrower_id=TEXT, assessment_date=DATE, risk_probability=DOUBLE, model_version=TEXT
)

APPLICATION = schema_of(
    application_id=TEXT,
    borrower_id=TEXT,
    application_date=DATE,
    requested_loan_amount=DOUBLE,
    approved_loan_amount=DOUBLE,
    loan_status=TEXT,
)

TREE_NODE = schema_of(
    feature=TEXT,
    threshold=DOUBLE,
    null_goes_left=BOOLEAN,
    left_child=INT,
    right_child=INT,
    cover=LONG,
    leaf_value=DOUBLE,
)

SOURCE_TABLES = {
    "borrower_signals": SIGNALS,
    "signal_file_lines": schema_of(
        line_id=LONG, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
    "signal_updates": schema_of(
        update_id=LONG,
        borrower_id=TEXT,
        observed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **types_of(READING),
    ),
    "risk_scores": RISK_SCORES,
    "risk_score_updates": schema_of(
        rescore_id=LONG, **types_of(RISK_SCORES), received_at=TIMESTAMP
    ),
    "loan_outcomes": schema_of(borrower_id=TEXT, is_default=INT, months_to_default=INT),
    "loan_requests": schema_of(
        borrower_id=TEXT, day_offset=INT, income_multiple=DOUBLE
    ),
    "loan_applications": schema_of(**types_of(APPLICATION), received_at=TIMESTAMP),
    "model_trees": schema_of(
        tree_id=LONG, borrower_type=TEXT, boosting_round=INT, nodes=ArrayType(TREE_NODE)
    ),
    "saved_selections": schema_of(
        selection_id=LONG,
        title=TEXT,
        borrower_types=TEXT_LIST,
        risk_categories=TEXT_LIST,
        employment_types=TEXT_LIST,
        locations=TEXT_LIST,
        loan_statuses=TEXT_LIST,
        age_min=INT,
        age_max=INT,
    ),
}

# Warehouse: five dimension tables with one row per borrower, plus the applications fact table.

PROFILES = "dim_borrower_profiles"
ALTERNATIVE_DATA = "dim_alternative_data"
TRADITIONAL_DATA = "dim_traditional_data"
RISK_ASSESSMENT = "dim_risk_assessment"
LOAN_PERFORMANCE = "dim_loan_performance"
APPLICATIONS = "fact_loan_applications"

WAREHOUSE_TABLES = {
    PROFILES: schema_of(
        borrower_id=TEXT,
        borrower_type=TEXT,
        age=INT,
        location=TEXT,
        employment_type=TEXT,
        is_gig_worker=INT,
    ),
    ALTERNATIVE_DATA: schema_of(
        borrower_id=TEXT, **dict.fromkeys(ALTERNATIVE_SIGNALS, DOUBLE)
    ),
    TRADITIONAL_DATA: schema_of(
        borrower_id=TEXT,
        credit_score=DOUBLE,
        payment_history_pct=DOUBLE,
        credit_inquiries=DOUBLE,
    ),
    RISK_ASSESSMENT: schema_of(
        borrower_id=TEXT,
        assessment_date=DATE,
        risk_probability=DOUBLE,
        risk_category=TEXT,
        model_version=TEXT,
    ),
    LOAN_PERFORMANCE: schema_of(
        borrower_id=TEXT,
        is_default=INT,
        months_to_default=INT,
        final_payment_status=TEXT,
    ),
    APPLICATIONS: APPLICATION,
}

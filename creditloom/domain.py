"""Lending domain constants: segments, risk tiers, the approval policy and model features."""

from datetime import date

# Borrower segments: without and with a credit-bureau record.
THIN_FILE = "Thin File"
TRADITIONAL = "Traditional"
SEGMENTS = (THIN_FILE, TRADITIONAL)

# Expected values of the profile columns.
SALARIED = "Salaried"
SELF_EMPLOYED = "Self-Employed"
GIG_WORKER = "Gig Worker"
UNEMPLOYED = "Unemployed"
EMPLOYMENT_TYPES = (SALARIED, SELF_EMPLOYED, GIG_WORKER, UNEMPLOYED)
LOCATIONS = ("Urban", "Suburban", "Rural")

# Risk tiers in ascending order, and the minimum default probabilities for medium and high risk.
LOW_RISK = "Low Risk"
MEDIUM_RISK = "Medium Risk"
HIGH_RISK = "High Risk"
TIERS = (LOW_RISK, MEDIUM_RISK, HIGH_RISK)
MEDIUM_RISK_THRESHOLD = 0.2
HIGH_RISK_THRESHOLD = 0.6

# Lending decisions and the policy's approval rate for each tier.
APPROVED = "Approved"
DECLINED = "Declined"
APPROVAL_RATES = {LOW_RISK: 1.0, MEDIUM_RISK: 0.7, HIGH_RISK: 0.2}

# A default within this many months of origination counts as early.
EARLY_DEFAULT_MONTHS = 6

# Default run settings: the seed for all random draws, the as-of date of the signal snapshot and
# the model version recorded with the scores.
SEED = 42
SNAPSHOT_DATE = date(2024, 1, 31)
MODEL_VERSION = "v1.0"

BUREAU_COLUMNS = ("credit_score", "traditional_payment_history_pct", "credit_inquiries")

ALTERNATIVE_SIGNALS = (
    "utility_on_time_pct",
    "rent_avg_days_late",
    "mobile_disconnects",
    "avg_bank_balance",
    "overdraft_events",
    "job_tenure_months",
)

# Columns that the feature stage scales to [0, 1].
SCALED_FEATURES = (
    *ALTERNATIVE_SIGNALS,
    "savings_ratio",
    "debt_to_income_ratio",
    "income_stability_score",
)

# All columns that the feature stage derives or transforms.
ENGINEERED_FEATURES = (*SCALED_FEATURES, "is_gig_worker", "payment_reliability_score")

# Model features. The thin-file set excludes the bureau columns, which those borrowers lack.
THIN_FILE_FEATURES = ("age", *ENGINEERED_FEATURES)
TRADITIONAL_FEATURES = (*THIN_FILE_FEATURES, *BUREAU_COLUMNS)
FEATURES_BY_SEGMENT = {THIN_FILE: THIN_FILE_FEATURES, TRADITIONAL: TRADITIONAL_FEATURES}

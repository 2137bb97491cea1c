"""File ingestion, feature engineering and borrower segment analysis."""

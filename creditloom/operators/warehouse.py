"""Reporting interface to the lending warehouse: six tables with the join key ``borrower_id``."""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import Column, DataFrame

from creditloom import schemas
from creditloom.functions.predicates import has_borrower
from creditloom.operators import star_schema
from creditloom.operators.features import build_features
from creditloom.operators.joins import star_join

# Source table for each warehouse table that is not derived from borrower signals.
_SOURCES = {
    schemas.RISK_ASSESSMENT: "risk_scores",
    schemas.LOAN_PERFORMANCE: "loan_outcomes",
    schemas.APPLICATIONS: "loan_applications",
}


class Warehouse:
    """The six warehouse tables, each loaded lazily by ``load_table(name)`` and memoised.

    Keys are unique in every table. Applications may be heavily skewed by borrower.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._fetch = cache(load_table)

    def table(self, name: str) -> DataFrame:
        """Return the table with the given name."""
        return self._fetch(name)

    @property
    def profiles(self) -> DataFrame:
        """Type, age, location and employment of each borrower."""
        return self.table(schemas.PROFILES)

    @property
    def alternative_data(self) -> DataFrame:
        """The scaled alternative signals of each borrower."""
        return self.table(schemas.ALTERNATIVE_DATA)

    @property
    def risk(self) -> DataFrame:
        """The default probability and risk tier of each scored borrower."""
        return self.table(schemas.RISK_ASSESSMENT)

    @property
    def performance(self) -> DataFrame:
        """The repayment outcome of each borrower, where available."""
        return self.table(schemas.LOAN_PERFORMANCE)

    @property
    def applications(self) -> DataFrame:
        """Deduplicated loan applications."""
        return self.table(schemas.APPLICATIONS)

    @property
    def application_records(self) -> DataFrame:
        """Applications as stored, a cheaper option for queries that tolerate duplicates."""
        return self.records(schemas.APPLICATIONS).select(schemas.APPLICATION.names)

    def records(self, name: str) -> DataFrame:
        """Return a table's underlying records, including its key columns and any duplicates."""
        return self.table(name)

    def per_borrower(
        self, where: Column | None = None, **aggregates: Column
    ) -> DataFrame:
        """Aggregate applications per borrower, optionally filtered by ``where``.

        Reports join this instead of individual applications. Partial aggregation runs before the
        shuffle, so even an account with a third of all applications causes no skew.
        """
        predicate = has_borrower() if where is None else has_borrower() & where
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return (
            self.applications.filter(predicate).groupBy("borrower_id").agg(*agg_exprs)
        )

    def joined(self) -> DataFrame:
        """Inner join all six tables on ``borrower_id``, returning one row per application."""
        profiles, *other_tables = map(self.table, schemas.WAREHOUSE_TABLES)
        return star_join(profiles, inner=other_tables)

    def register_views(self, names: Iterable[str] = schemas.WAREHOUSE_TABLES) -> None:
        """Register the given tables as temporary views with the same names."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)


class SourceWarehouse(Warehouse):
    """The six tables as views over the source tables, for reporting without a warehouse load.

    The views contain recorded scores and manual lending decisions, with duplicates removed.
    """

    def __init__(self, read_source: Callable[[str], DataFrame]):
        self._source = cache(read_source)
        super().__init__(self._derive)

    def records(self, name: str) -> DataFrame:
        return self._source(_SOURCES.get(name, "borrower_signals"))

    def _derive(self, name: str) -> DataFrame:
        match name:
            case schemas.PROFILES:
                return star_schema.borrower_profiles(self.records(name))
            case schemas.ALTERNATIVE_DATA:
                return star_schema.alternative_data(build_features(self.records(name)))
            case schemas.TRADITIONAL_DATA:
                return star_schema.traditional_data(self.records(name))
            case schemas.RISK_ASSESSMENT:
                return star_schema.risk_assessment(self.records(name))
            case schemas.LOAN_PERFORMANCE:
                outcomes = star_schema.deduplicate_outcomes(self.records(name))
                return star_schema.loan_performance(outcomes)
            case schemas.APPLICATIONS:
                return star_schema.deduplicate_applications(self.application_records)
        raise KeyError(f"The warehouse has no table named {name}.")

"""The datasets of the portfolio dashboard, for any number of filter selections at once.

The warehouse is first reduced to a *book* with one row per borrower, so no borrower is a hot key.
Borrowers whom no selection can tell apart form a *cell*. Each dataset totals its cells, or cuts
them down to their leaders, before it matches them with the selections. So the work on borrowers
does not grow with the number of selections.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    inline,
    inline_outer,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from creditloom import domain
from creditloom.functions.numeric import percent, sum_or_zero
from creditloom.functions.predicates import (
    has_borrower,
    in_segment,
    in_tier,
    is_approved,
    is_early_default,
)
from creditloom.operators.joins import star_join
from creditloom.operators.layout import unpivot_to_rows
from creditloom.operators.lending import (
    EARLY_DEFAULT_COLUMNS,
    EARLY_DEFAULT_ORDER,
    sum_defaulted_loans,
)
from creditloom.operators.ordering import top_n_per_group
from creditloom.operators.selections import (
    PROFILE_FACETS,
    STATUS,
    SELECTED_STATUSES,
    TIER,
    Filters,
    Selection,
    matches_facet_filter,
    selection_table,
)
from creditloom.operators.warehouse import Warehouse

TOP_N_LIMIT = 50

# What selections see of a borrower, apart from the statuses of their applications.
CELL_DIMENSIONS = ("age", *PROFILE_FACETS, TIER)


class Portfolio:
    """A warehouse seen through ``selections``. Every dataset starts with ``selection_id``."""

    def __init__(
        self, warehouse: Warehouse, selections: DataFrame | Sequence[Selection]
    ):
        self.warehouse = warehouse
        self.book = _build_loan_book(warehouse)
        if not isinstance(selections, DataFrame):
            selections = selection_table(self.book.sparkSession, selections)
        self.filters = Filters(warehouse, selections)

    def selection_ids(self) -> DataFrame:
        """One row per selection."""
        return self.filters.table.select("selection_id")

    def selected_borrowers(self) -> DataFrame:
        """The borrowers that each selection lets through, with their passing applications."""
        passing = F.filter(
            "by_status", lambda entry: matches_facet_filter(STATUS, entry[STATUS])
        )
        count = aggregate(
            passing["applications"], lit(0).cast("long"), lambda a, b: a + b
        )
        return self.filters.matches(self.book, col("statuses")).select(
            "selection_id",
            "borrower_id",
            TIER,
            zeroifnull(count).alias("matching_applications"),
        )

    def _by_status(self) -> DataFrame:
        """A row for each borrower and status, and one of nulls for a borrower who never applied."""
        return self.book.select("*", inline_outer("by_status"))

    def kpis(self) -> DataFrame:
        """The headline figures; a selection that matches nobody has 0 borrowers and nulls.

        Apart from ``total_borrowers``, a borrower weighs once per passing application.
        ``default_rate`` sets all defaults, those of declined applicants too, against the approved
        applications, so it can exceed 100; ``approved_default_rate`` is the rate on loans.
        ``avg_approved_amount`` includes the zeros of declined applications.
        """
        weight = coalesce("applications", lit(1))
        probability = col("risk_probability")
        cells = (
            self._by_status()
            .groupBy(*CELL_DIMENSIONS, "statuses", STATUS)
            .agg(
                F.count("*").alias("borrowers"),
                F.sum(weight).alias("weight"),
                F.sum(col("is_default") * weight).alias("defaults"),
                F.sum(probability * weight).alias("risk"),
                F.sum(when(probability.isNotNull(), weight)).alias("scored"),
                *(
                    F.sum(name).alias(name)
                    for name in ("applications", "volume", "amounts")
                ),
            )
        )

        def weight_of(segment: str) -> Column:
            return F.sum(when(in_segment(segment), col("weight")).otherwise(0))

        # A borrower is in one cell for each of their statuses, and counts in the first that passes.
        passing = array_intersect("statuses", coalesce(SELECTED_STATUSES, "statuses"))
        counted = when(col(STATUS).eqNullSafe(array_min(passing)), col("borrowers"))
        figures = (
            self.filters.matches(cells, array(STATUS))
            .groupBy("selection_id")
            .agg(
                F.sum(counted).alias("total_borrowers"),
                weight_of(domain.THIN_FILE).alias("thin_file_count"),
                weight_of(domain.TRADITIONAL).alias("traditional_count"),
                percent(_approved_loan_count(), F.sum("applications")).alias(
                    "approval_rate"
                ),
                percent(F.sum("defaults"), _approved_loan_count()).alias(
                    "default_rate"
                ),
                try_divide(F.sum("risk"), F.sum("scored")).alias("avg_risk_score"),
                try_divide(F.sum("volume"), F.sum("amounts")).alias(
                    "avg_approved_amount"
                ),
            )
        )
        every_selection = self.selection_ids().join(figures, "selection_id", "left")
        return every_selection.fillna({"total_borrowers": 0})

    def borrower_distribution(self) -> DataFrame:
        """The number of selected borrowers of each type."""
        cells = self.book.groupBy(*CELL_DIMENSIONS, "statuses").count()
        passing = self.filters.matches(cells, col("statuses"))
        return passing.groupBy("selection_id", "borrower_type").agg(
            F.sum("count").alias("count")
        )

    def _lent_to(self, condition: Column) -> DataFrame:
        """The scored borrowers with a loan who meet ``condition``; only their loans can pass."""
        has_loan = array_contains("statuses", domain.APPROVED)
        borrowers = self.book.filter(_is_scored() & has_loan & condition)
        return borrowers.withColumn("statuses", lit([domain.APPROVED]))

    def _default_rates(self, *groups: str) -> DataFrame:
        cells = (
            self._lent_to(col("has_outcome"))
            .groupBy(*CELL_DIMENSIONS, "statuses")
            .agg(
                sum_defaulted_loans("loans").alias("defaulted"),
                F.sum("loans").alias("loans"),
            )
        )
        return (
            self.filters.matches(cells, col("statuses"))
            .groupBy("selection_id", *groups)
            .agg(percent(F.sum("defaulted"), F.sum("loans")).alias("default_rate"))
        )

    def approved_default_rate(self) -> DataFrame:
        """The default rate of approved loans to scored borrowers, by borrower type."""
        return self._default_rates("borrower_type")

    def default_rate_matrix(self) -> DataFrame:
        """That rate with a row for each tier and a column for each segment; null without loans."""

        def cell(tier: str, segment: str) -> Column:
            return F.max(when(in_tier(tier) & in_segment(segment), col("default_rate")))

        lines = (
            {
                TIER: tier,
                "tier_order": order,
                "thin_file": cell(tier, domain.THIN_FILE),
                "traditional": cell(tier, domain.TRADITIONAL),
            }
            for order, tier in enumerate(domain.TIERS, start=1)
        )
        rates = self._default_rates(TIER, "borrower_type")
        return rates.groupBy("selection_id").agg(unpivot_to_rows(*lines))

    def approval_rate_by_employment(self) -> DataFrame:
        """The approval rate of each employment type, highest first within a selection."""
        applied = self._by_status().dropna(subset="applications")
        cells = applied.groupBy(*CELL_DIMENSIONS, STATUS).agg(
            F.sum("applications").alias("applications")
        )
        return (
            self.filters.matches(cells, array(STATUS))
            .groupBy("selection_id", "employment_type")
            .agg(
                percent(_approved_loan_count(), F.sum("applications")).alias(
                    "approval_rate"
                )
            )
            .orderBy("selection_id", desc("approval_rate"), "employment_type")
        )

    def safest_approved_thin_files(self, count: int = TOP_N_LIMIT) -> DataFrame:
        """The approved thin-file loans with the lowest probabilities, unknown ones first."""
        shown = (
            "employment_type",
            "location",
            "risk_probability",
            TIER,
            "approved_loan_amount",
        )
        return self._list_applications(
            self._lent_to(in_segment(domain.THIN_FILE)),
            self.warehouse.application_records.filter(is_approved()),
            ("risk_probability", "borrower_id"),
            ("borrower_id", "application_id", *shown),
            count,
        )

    def early_defaults(
        self, months: int = domain.EARLY_DEFAULT_MONTHS, count: int = TOP_N_LIMIT
    ) -> DataFrame:
        """The passing applications, declined ones too, of the borrowers who defaulted soonest."""
        return self._list_applications(
            self.book.filter(
                _is_scored() & is_early_default(months) & isnotnull("statuses")
            ),
            self.warehouse.application_records,
            EARLY_DEFAULT_ORDER,
            EARLY_DEFAULT_COLUMNS,
            count,
        )

    def _list_applications(
        self,
        borrowers: DataFrame,
        applications: DataFrame,
        order: Sequence[str],
        columns: Sequence[str],
        count: int,
    ) -> DataFrame:
        """Each selection's first ``count`` passing applications, in the order of their borrowers.

        Whoever passes has a passing application, so the first ``count`` borrowers are enough. A
        leader's own applications are cut down too, before they are repeated for each selection.
        """
        in_cells = top_n_per_group(
            borrowers, count, order, [*CELL_DIMENSIONS, "statuses"], "cell_rank"
        )
        passing = self.filters.matches(in_cells, col("statuses"))
        leaders = top_n_per_group(
            passing, count, order, ["selection_id"], "borrower_rank"
        )
        stored = [name for name in columns if name in applications.columns]
        own = applications.select(STATUS, *stored)
        shown = [name for name in columns if name in borrowers.columns]
        selections = collect_list(struct("selection_id", SELECTED_STATUSES))
        listed = leaders.groupBy(*shown).agg(sort_array(selections).alias("selections"))
        fetched = star_join(own, inner=[self.filters.hinted(listed, count)]).distinct()
        candidates = (
            top_n_per_group(
                fetched, count, ["application_id"], ["borrower_id", STATUS], "own_rank"
            )
            .select("*", inline("selections"))
            .filter(matches_facet_filter(STATUS, col(STATUS)))
        )
        place = ("selection_id", "list_rank")
        ranked = top_n_per_group(
            candidates, count, [*order, "application_id"], ["selection_id"], "list_rank"
        )
        return ranked.select(*place, *columns).orderBy(*place)


def _build_loan_book(warehouse: Warehouse) -> DataFrame:
    """Totals that a dataset does not use are pruned, and so is an unused join of outcomes."""
    totals = {
        "applications": F.count("*"),
        "volume": F.sum("approved_loan_amount"),
        "amounts": F.count("approved_loan_amount"),
    }
    applied = (
        warehouse.applications.filter(has_borrower())
        .groupBy("borrower_id", STATUS)
        .agg(*(value.alias(name) for name, value in totals.items()))
        .groupBy("borrower_id")
        .agg(
            sort_array(collect_set(STATUS)).alias("statuses"),
            collect_list(struct(STATUS, *totals)).alias("by_status"),
            _approved_loan_count().alias("loans"),
        )
    )
    # Merging, as large tables do anyway, also shares a small book among the cores.
    scores = warehouse.risk.select("borrower_id", "risk_probability", TIER).hint(
        "merge"
    )
    outcomes = warehouse.performance.select(
        "borrower_id", "is_default", "months_to_default", lit(True).alias("has_outcome")
    )
    profiles = warehouse.profiles.select("borrower_id", "age", *PROFILE_FACETS)
    return star_join(profiles, left=[scores, applied, outcomes])


def _approved_loan_count() -> Column:
    """Aggregate over rows by status: the number of approved applications."""
    return sum_or_zero(when(is_approved(), col("applications")))


def _is_scored() -> Column:
    """Every row of the risk table has a tier, even one without a probability."""
    return isnotnull(TIER)

"""Faceted portfolio filters: list the available options and match rows to saved selections."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    arrays_overlap,
    col,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    to_json,
    when,
    zeroifnull,
)

from creditloom import domain, schemas
from creditloom.operators.joins import MAX_BROADCAST_BYTES, union_all
from creditloom.operators.layout import unpivot_to_rows
from creditloom.operators.ordering import add_group_position
from creditloom.operators.warehouse import Warehouse
from creditloom.runtime import checkpointed, create_small_dataframe

TIER = "risk_category"
STATUS = "loan_status"
PROFILE_FACETS = ("borrower_type", "employment_type", "location")

# Maps each facet to the saved-selection column that holds its selected values.
LIST_COLUMNS = {
    "borrower_type": "borrower_types",
    TIER: "risk_categories",
    "employment_type": "employment_types",
    "location": "locations",
    STATUS: "loan_statuses",
}
FACETS = tuple(LIST_COLUMNS)
SELECTED_STATUSES = LIST_COLUMNS[STATUS]

# Rows join to selections on ten-year age buckets; out-of-range ages clamp to the first or last.
DECADES = 10


@dataclass(frozen=True)
class Selection:
    """An inclusive age range and the selected values for each facet.

    A facet with no selected values matches everything, including nulls. A null age never matches.
    """

    selection_id: int
    age_min: int
    age_max: int
    ticked: Mapping[str, Iterable[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_facets = set(self.ticked) - set(FACETS)
        if unknown_facets:
            raise ValueError(
                f"Unknown facets {sorted(unknown_facets)}; there are {FACETS}."
            )


def selection_table(spark: SparkSession, selections: Iterable[Selection]) -> DataFrame:
    """Convert selections to a DataFrame with the schema of the saved selections table."""
    schema = schemas.schema_of(
        selection_id=schemas.LONG,
        age_min=schemas.INT,
        age_max=schemas.INT,
        **dict.fromkeys(LIST_COLUMNS.values(), schemas.TEXT_LIST),
    )
    rows = (
        (
            sel.selection_id,
            sel.age_min,
            sel.age_max,
            *(list(sel.ticked.get(f, ())) for f in FACETS),
        )
        for sel in selections
    )
    return create_small_dataframe(spark, rows, schema)


def matches_facet_filter(facet: str, value: Column) -> Column:
    """Check ``value`` against a facet in ``Filters.table``. Null never matches an active filter."""
    return isnull(LIST_COLUMNS[facet]) | array_contains(LIST_COLUMNS[facet], value)


class Filters:
    """Saved selections resolved against a warehouse, kept in a DataFrame to scale to any number.

    In ``table``, no-op filter lists (empty or containing every available value) are set to null.
    """

    def __init__(self, warehouse: Warehouse, selections: DataFrame):
        self.table = checkpointed(_nullify_noop_filters(warehouse, selections))
        size_bytes = F.sum(
            octet_length(to_json(struct("*"), {"ignoreNullFields": "false"}))
        )
        self._bytes = self.table.agg(size_bytes).first()[0] or 0

    def hinted(self, rows: DataFrame, max_rows_per_selection: int) -> DataFrame:
        """Hint a broadcast join if ``rows`` is estimated to be small, else a sort-merge join."""
        can_broadcast = self._bytes * max_rows_per_selection <= MAX_BROADCAST_BYTES
        return rows.hint("broadcast" if can_broadcast else "merge")

    def matches(self, rows: DataFrame, statuses: Column) -> DataFrame:
        """Join each row to every selection it matches; only one of its ``statuses`` must match."""
        decades = sequence(_decade("age_min"), _decade("age_max"))
        exploded_df = self.hinted(
            self.table.withColumn("decade", explode(decades)), DECADES
        )
        join_conditions = [
            _decade("age") == col("decade"),
            col("age").between(col("age_min"), col("age_max")),
            *(
                matches_facet_filter(facet, col(facet))
                for facet in (*PROFILE_FACETS, TIER)
            ),
            isnull(SELECTED_STATUSES) | arrays_overlap(SELECTED_STATUSES, statuses),
        ]
        return rows.join(exploded_df, join_conditions)


def _decade(age: str) -> Column:
    return expr(f"least(greatest({age} DIV 10, 0), {DECADES - 1})")


def _nullify_noop_filters(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Set a filter list to null if it is empty or contains every available value."""
    facets = (*PROFILE_FACETS, STATUS)
    options = checkpointed(_distinct_facet_values(warehouse).dropna())
    totals = options.agg(*(count_if(col("facet") == facet) for facet in facets)).first()
    unpivot_expr = unpivot_to_rows(
        *({"facet": facet, "ticked": col(LIST_COLUMNS[facet])} for facet in facets)
    )
    selected_counts = (
        selections.select("selection_id", unpivot_expr)
        .withColumn("option_value", explode(array_distinct("ticked")))
        .join(options, ["facet", "option_value"], "semi")
        .groupBy("selection_id")
        .agg(*(count_if(col("facet") == facet).alias(facet) for facet in facets))
    )
    unselected_counts = {
        facet: total - zeroifnull(facet) for facet, total in zip(facets, totals)
    }
    unselected_counts[TIER] = size(
        array_except(lit(list(domain.TIERS)), LIST_COLUMNS[TIER])
    )
    return selections.join(selected_counts, "selection_id", "left").select(
        "selection_id",
        "age_min",
        "age_max",
        *(
            when((size(name) > 0) & (unselected_counts[facet] > 0), col(name)).alias(
                name
            )
            for facet, name in LIST_COLUMNS.items()
        ),
    )


def _distinct_facet_values(warehouse: Warehouse) -> DataFrame:
    """Return the distinct ``option_value``s, including null, of each ``facet`` except risk tier."""
    sources = (
        (warehouse.profiles, list(PROFILE_FACETS)),
        (warehouse.application_records, [STATUS]),
    )
    return union_all(
        table.select(names).unpivot([], names, "facet", "option_value")
        for table, names in sources
    ).distinct()


def filter_options(warehouse: Warehouse) -> DataFrame:
    """Return the numbered options for each filter, plus the minimum and maximum age."""
    numbered_df = add_group_position(
        _distinct_facet_values(warehouse), ["option_value"], by=["facet"]
    ).select(
        "facet", (col("position") + 1).cast("int").alias("option_no"), "option_value"
    )
    fixed_facets = {
        TIER: domain.TIERS,
        "age_bounds": (F.min("age").cast("string"), F.max("age").cast("string")),
    }
    options = (
        {"facet": facet, "option_no": option_no, "option_value": value}
        for facet, values in fixed_facets.items()
        for option_no, value in enumerate(values, start=1)
    )
    return numbered_df.unionByName(warehouse.profiles.select(unpivot_to_rows(*options)))

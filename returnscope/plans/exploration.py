"""Exploratory analysis of an order history: profiling, distributions and drivers of returns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.concurrency import run_concurrently
from returnscope.functions.dates import completed_years
from returnscope.operators import breakdowns, profiling, significance
from returnscope.operators.conversion import (
    convert_types,
    deduplicate_history,
    deduplicate_lines,
)
from returnscope.operators.customers import lines_by_tenure
from returnscope.operators.distributions import Distribution, find_outliers
from returnscope.operators.features import (
    derive_categorical_features,
    derive_exploration_features,
    deduplicate_and_flag_history,
    with_department_rate,
    with_purchase_features,
)
from returnscope.operators.frames import (
    COLUMN_NAME,
    add_missing_column_rows,
    create_local_df,
    materialize_locally,
    numeric_columns,
)
from returnscope.schema import (
    AMOUNT_COLUMNS,
    CATEGORY_COLUMNS,
    DATE_COLUMNS,
    IDENTIFIER_COLUMNS,
    LABEL,
    LINE_COLUMNS,
    require_columns,
)
from returnscope.sources import outputs
from returnscope.sources.order_files import read_order_lines
from returnscope.sources.scratch import checkpoint, stage_as_parquet

UNSIZED = "~"
HIGH_COST_THRESHOLD = 55
HISTOGRAM_BINS = 15

NUMERIC_COLUMNS = (*AMOUNT_COLUMNS, LABEL)
STRING_COLUMNS = tuple(name for name in LINE_COLUMNS if name not in AMOUNT_COLUMNS)
FLAGS = ("repeat_return_flag", "multi_item_order", "holiday")
BEHAVIOUR_FEATURES = (
    "avg_purchase_cost",
    "days_since_first_order",
    "customer_lifetime_value",
    "order_frequency",
    "product_return_rate",
    "recent_return_rate",
    "price_sensitivity",
    "avg_days_between_orders",
)
# Candidate model features, grouped by the significance test that applies to them.
CATEGORICAL_CANDIDATES = (*CATEGORY_COLUMNS, *FLAGS, "season", "day_of_week")
NUMERIC_CANDIDATES = (
    *AMOUNT_COLUMNS,
    "msrp",
    "avg_purchase_cost",
    "product_return_rate",
    "recent_return_rate",
    "price_sensitivity",
    "days_between_orders",
    "avg_days_between_orders",
    "customer_age",
    "days_since_first_order",
    "customer_lifetime_value",
)


class Exploration:
    """Exploratory reports for a labelled order history.

    The column profile, preview, numeric and text summaries and unsized report include duplicate
    lines. All other reports are deduplicated. With ``shared``, deduplication and feature
    derivation run once for all reports; otherwise each reads only what it needs.
    """

    def __init__(self, history: DataFrame, shared: bool = False):
        require_columns(history, [*LINE_COLUMNS, LABEL])
        self._history = history
        self._typed = convert_types(history)
        self._shared = None
        if shared:
            lines = deduplicate_and_flag_history(history)
            enriched = with_purchase_features(lines, skip_unknown_gaps=True)
            self._shared = stage_as_parquet(with_department_rate(enriched, lines))

    def column_profile(self) -> DataFrame:
        """Return each column's type and its counts of present and missing values."""
        return profiling.profile_columns(self._history)

    def preview(self) -> DataFrame:
        """Return the five lines with the lowest ids."""
        return profiling.preview(self._history)

    def numeric_summary(self) -> DataFrame:
        """Return the count, mean, spread and exact quartiles of the amounts and the label."""
        return Distribution.tally(self._typed, NUMERIC_COLUMNS).summary()

    def text_summary(self) -> DataFrame:
        """Return the count, distinct count and mode of each string column."""
        return profiling.describe_text(self._history, STRING_COLUMNS)

    def unsized_by_department(self) -> DataFrame:
        """Rank departments by their number of lines for unsized products."""
        unsized = self._history.where(F.col("product_size") == UNSIZED)
        return breakdowns.rank_departments(unsized).drop("total_count")

    def key_uniqueness(self) -> DataFrame:
        """Check which identifier columns are unique."""
        keys = self._distinct("order_id", "customer_id")
        return profiling.check_uniqueness(keys, IDENTIFIER_COLUMNS)

    def category_counts(self) -> DataFrame:
        """Rank states, departments, sizes and labels by line count."""
        columns = (*CATEGORY_COLUMNS, LABEL)
        return breakdowns.rank_categories(self._distinct(*columns), columns)

    def high_cost_by_department(
        self, threshold: float = HIGH_COST_THRESHOLD
    ) -> DataFrame:
        """Count the lines that cost more than ``threshold``, in total and by department."""
        return breakdowns.rank_departments(self.costly_lines(threshold))

    def costly_lines(self, threshold: float = HIGH_COST_THRESHOLD) -> DataFrame:
        """Return the ``id`` and department of the lines that cost more than ``threshold``."""
        is_high_cost = F.col("product_cost") > threshold
        raw_lines = self._history
        # Predicate pushdown works only on the raw numeric column, not on the converted one.
        if "product_cost" in numeric_columns(raw_lines):
            raw_lines = raw_lines.where(is_high_cost)
        return deduplicate_lines(
            convert_types(raw_lines).where(is_high_cost), "product_department"
        )

    def histograms(self) -> DataFrame:
        """Compute histograms of cost, discount and price."""
        return self._amounts().histograms(HISTOGRAM_BINS)

    def density_curves(self) -> DataFrame:
        """Compute density curves of cost, discount and price."""
        return self._amounts().densities()

    def years(self) -> DataFrame:
        """Count lines by birth year and by order year."""
        return breakdowns.count_by_year(self._distinct(*DATE_COLUMNS), DATE_COLUMNS)

    def boxes(self) -> DataFrame:
        """Compute box plots of amounts and age for ``all``, ``returned`` and ``kept`` lines."""
        age = completed_years(F.col("customer_birth_date"), F.col("order_date"))
        label_cohort = F.when(F.col(LABEL) == 1, "returned").when(
            F.col(LABEL) == 0, "kept"
        )
        lines = (
            self._distinct(*NUMERIC_COLUMNS, *DATE_COLUMNS)
            .withColumn("customer_age", age)
            .withColumn("cohort", F.explode(F.array(F.lit("all"), label_cohort)))
            .where("cohort IS NOT NULL")
        )
        box_stats = Distribution.tally(
            lines, [*AMOUNT_COLUMNS, "customer_age"], by=["cohort"]
        ).boxes()
        return box_stats.select(COLUMN_NAME, *box_stats.drop(COLUMN_NAME).columns)

    def outliers(self) -> DataFrame:
        """Return the costs, discounts and prices outside the box-plot fences."""
        return find_outliers(
            checkpoint(self._distinct(*AMOUNT_COLUMNS)), AMOUNT_COLUMNS
        )

    def tenure_summary(self) -> DataFrame:
        """Summarise the days between each purchase and the customer's first order."""
        column = "days_since_first_order"
        tenures = lines_by_tenure(
            self._distinct("customer_id", "order_date")
        ).selectExpr(
            f"'{column}' AS {COLUMN_NAME}",
            f"double({column}) AS value",
            "line_count AS weight",
        )
        summary = Distribution(checkpoint(tenures), (COLUMN_NAME,)).summary()
        return add_missing_column_rows(summary, [column]).fillna(0, ["value_count"])

    def density_curves_by_label(self) -> DataFrame:
        """Compute density curves of the behavioural features for returned and for kept lines."""
        labelled = self._featured().dropna(subset=[LABEL])
        curves = Distribution.tally(
            labelled, BEHAVIOUR_FEATURES, by=[LABEL]
        ).densities()
        return curves.select(
            F.col(COLUMN_NAME).alias("feature"), LABEL, "point", "x", "density"
        )

    def counts_by_label(self) -> DataFrame:
        """Count returned and kept lines for each state, department, size and flag."""
        lines = self._featured(derive_categorical_features)
        return breakdowns.count_by_label(lines, (*CATEGORY_COLUMNS, *FLAGS))

    def return_percent(self) -> DataFrame:
        """Rank states, departments and sizes by the percentage of lines returned."""
        lines = self._distinct(*CATEGORY_COLUMNS, LABEL)
        return breakdowns.rank_by_return_percent(lines, CATEGORY_COLUMNS)

    def season_shares(self) -> DataFrame:
        """Compute the proportions of returned and kept lines in each season."""
        return breakdowns.shares_by_season(self._distinct("order_date", LABEL))

    def return_frequency(self) -> DataFrame:
        """Count customers by their number of returned lines."""
        return breakdowns.count_customers_by_returns(
            self._distinct("customer_id", LABEL)
        )

    def repeat_returns(self) -> DataFrame:
        """Rank departments by return percentage, with the contribution of repeat returners."""
        lines = self._distinct("customer_id", "product_department", LABEL)
        return breakdowns.repeat_returns_by_department(lines)

    def chi_square_tests(self, stored: DataFrame | None = None) -> DataFrame:
        """Test whether each categorical candidate feature is independent of the label."""
        lines = self._featured(derive_categorical_features, stored)
        return significance.chi_square_test(lines, CATEGORICAL_CANDIDATES)

    def welch_tests(self, stored: DataFrame | None = None) -> DataFrame:
        """Test whether each numeric candidate feature has the same mean for both labels."""
        return significance.welch_t_test(
            self._featured(stored=stored), NUMERIC_CANDIDATES
        )

    def significance(self) -> DataFrame:
        """Rank all candidate features by the significance of their association with returns."""
        # Each test derives only the features it reads, so features are not materialised here.
        lines = self._stored()
        tasks = [
            lambda: materialize_locally(self.chi_square_tests(lines)),
            lambda: materialize_locally(self.welch_tests(lines)),
        ]
        return significance.rank_by_significance(
            *run_concurrently(self._typed.sparkSession, tasks)
        )

    def _distinct(self, *columns: str) -> DataFrame:
        if self._shared is None:
            return deduplicate_lines(self._typed, *columns)
        return self._shared.select("id", *columns)

    def _stored(self) -> DataFrame:
        return (
            deduplicate_history(self._history) if self._shared is None else self._shared
        )

    def _featured(
        self,
        derive_features=derive_exploration_features,
        stored: DataFrame | None = None,
    ) -> DataFrame:
        lines = self._stored() if stored is None else stored
        return derive_features(lines) if self._shared is None else lines

    def _amounts(self) -> Distribution:
        return Distribution.tally(self._distinct(*AMOUNT_COLUMNS), AMOUNT_COLUMNS)


_REPORTS = (
    Exploration.column_profile,
    Exploration.preview,
    Exploration.numeric_summary,
    Exploration.text_summary,
    Exploration.key_uniqueness,
    Exploration.histograms,
    Exploration.density_curves,
    Exploration.years,
    Exploration.boxes,
    Exploration.tenure_summary,
    Exploration.density_curves_by_label,
    Exploration.season_shares,
    Exploration.return_frequency,
    Exploration.repeat_returns,
    Exploration.chi_square_tests,
    Exploration.welch_tests,
    Exploration.significance,
)
# These can grow with the history, so they are written by the executors.
_UNBOUNDED_TABLES = (
    Exploration.outliers,
    Exploration.unsized_by_department,
    Exploration.category_counts,
    Exploration.high_cost_by_department,
    Exploration.counts_by_label,
    Exploration.return_percent,
)


def explore(spark: SparkSession, history_path: str, output_dir: str) -> DataFrame:
    """Write every exploration table as CSV and return their names, row and column counts."""
    exploration = Exploration(read_order_lines(spark, history_path), shared=True)

    def publish_report(build_table) -> tuple[str, int, int]:
        report = materialize_locally(build_table(exploration))
        outputs.write_report(report, f"{output_dir}/{build_table.__name__}")
        return build_table.__name__, report.count(), len(report.columns)

    def publish_table(build_table) -> tuple[str, int, int]:
        table = build_table(exploration)
        outputs.write_csv(table, f"{output_dir}/{build_table.__name__}")
        written = outputs.read_csv(spark, f"{output_dir}/{build_table.__name__}")
        return build_table.__name__, written.count(), len(table.columns)

    tasks = [partial(publish_table, build_table) for build_table in _UNBOUNDED_TABLES]
    tasks += [partial(publish_report, build_table) for build_table in _REPORTS]
    manifest = run_concurrently(spark, tasks)
    return create_local_df(
        spark, manifest, "table_name string, row_count bigint, column_count int"
    )

"""Group-level baseline statistics used to compute per-employee features."""

from collections.abc import Collection, Mapping
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, try_divide

from rosterlens.functions.numbers import clip, finite_or_null
from rosterlens.operators.quantiles import (
    StatsByMeasure,
    Measure,
    describe,
    describe_together,
)
from rosterlens.runtime.filesystem import join_path
from rosterlens.runtime.joins import join_group_stats
from rosterlens.runtime.parallel import run_concurrently
from rosterlens.runtime.summaries import coalesce_if_small, materialize
from rosterlens.sources.tables import write_table

# Prefix of the statistic columns in a baseline table. All other columns are join keys.
BASELINE_PREFIX = "baseline_"

# Metrics to average for each mean-based baseline kind.
_MEAN_METRICS_BY_DIMENSION = {
    "department": ("salary", "satisfaction"),
    "level": ("salary",),
}


@dataclass(frozen=True)
class ProfileColumns:
    """Input column names for feature computation. Defaults match the talent profile schema."""

    department: str = "department"
    level: str = "job_level"
    salary: str = "salary"
    ratings: tuple[str, ...] = (
        "performance_rating_1",
        "performance_rating_2",
        "performance_rating_3",
    )
    months_since_promotion: str = "months_since_last_promotion"
    manager_changes: str = "num_manager_changes_2yr"
    satisfaction: str = "satisfaction_score"
    tenure_months: str = "tenure_months"

    def names(self) -> set[str]:
        return {
            *self.ratings,
            *(name for name in astuple(self) if isinstance(name, str)),
        }

    def keys_of(self, kind: str) -> list[str]:
        """Return the grouping keys for a baseline kind, or an empty list for a global statistic."""
        department = [self.department]
        level = [self.level]
        return {
            "department": department,
            "level": level,
            "peers": department + level,
        }.get(kind, [])

    def workload(self) -> Column:
        """Return latest rating * satisfaction / tenure in months, or null if undefined."""
        effort = col(self.ratings[-1]) * col(self.satisfaction)
        return finite_or_null(try_divide(effort, finite_or_null(self.tenure_months)))


@dataclass(frozen=True)
class Baselines:
    """Materialized tables of group statistics, keyed by baseline kind.

    The kinds are ``department`` (mean salary and satisfaction), ``level`` (mean salary), ``peers``
    (median salary per department and level), ``promotion`` and ``workload`` (global medians).
    They are aggregated and joined back to avoid shuffling employee rows on low-cardinality keys.
    """

    tables: Mapping[str, DataFrame]

    @classmethod
    def measure(
        cls,
        rows: DataFrame,
        kinds: Collection[str],
        columns: ProfileColumns = ProfileColumns(),
        exact: bool = True,
        figures: StatsByMeasure | None = None,
        tally: DataFrame | None = None,
    ) -> "Baselines":
        """Compute the requested baselines from ``rows``. Medians are approximate unless ``exact``.

        All means share one scan, and all medians share one quantile search. To reuse existing
        scans, pass the statistics for ``build_median_measures`` as ``figures`` and a DataFrame
        aggregated with ``mean_aggregates`` as ``tally``.
        """
        jobs = [
            partial(
                _compute_means,
                rows,
                [kind for kind in _MEAN_METRICS_BY_DIMENSION if kind in kinds],
                columns,
                tally,
            ),
            partial(
                _compute_medians,
                rows,
                build_median_measures(kinds, columns),
                exact,
                figures,
            ),
        ]
        means, medians = run_concurrently(rows.sparkSession, jobs)
        return cls(means | medians).only(kinds)

    @classmethod
    def load(
        cls, spark: SparkSession, base_path: str, kinds: Collection[str]
    ) -> "Baselines":
        return cls(
            {
                kind: materialize(spark.read.parquet(join_path(base_path, kind)))
                for kind in kinds
            }
        )

    def save(self, base_path: str) -> None:
        for kind, baseline_df in self.tables.items():
            write_table(
                baseline_df.coalesce(1) if baseline_df.isLocal() else baseline_df,
                join_path(base_path, kind),
            )

    def only(self, kinds: Collection[str]) -> "Baselines":
        return Baselines({kind: self.tables[kind] for kind in sorted(kinds)})

    def evaluate(self, rows: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
        """Add columns from expressions that reference the baselines of each row's groups."""
        baseline_cols = []
        for baseline_df in self.tables.values():
            stat_cols = [
                name for name in baseline_df.columns if name.startswith(BASELINE_PREFIX)
            ]
            rows = join_group_stats(
                rows,
                baseline_df,
                [name for name in baseline_df.columns if name not in stat_cols],
            )
            baseline_cols += stat_cols
        return rows.withColumns(dict(expressions)).drop(*baseline_cols)


def build_median_measures(
    kinds: Collection[str], columns: ProfileColumns
) -> dict[str, Measure]:
    """Return a ``Measure`` for each median-based baseline in ``kinds``."""
    sources = {
        "peers": columns.salary,
        "promotion": columns.months_since_promotion,
        "workload": columns.workload(),
    }
    if unknown_kinds := set(kinds) - {*sources, *_MEAN_METRICS_BY_DIMENSION}:
        raise ValueError(
            f"Unknown kinds of baseline: {', '.join(sorted(unknown_kinds))}"
        )
    median_kinds = [kind for kind in sources if kind in kinds]
    return {
        kind: Measure(sources[kind], columns.keys_of(kind)) for kind in median_kinds
    }


def mean_aggregates(rows: DataFrame, columns: ProfileColumns) -> list[Column]:
    """Return partial aggregates for the means. The grouping must include the baselines' keys."""
    sources = {"salary": columns.salary, "satisfaction": columns.satisfaction}
    return [
        call_function(agg_name, finite_or_null(source)).alias(f"{agg_name}_of_{metric}")
        for metric, source in sources.items()
        for agg_name in ("sum", "count", "min", "max")
        if source in rows.columns
    ]


def _compute_medians(
    rows: DataFrame,
    measures: Mapping[str, Measure],
    exact: bool,
    figures: StatsByMeasure | None,
) -> dict[str, DataFrame]:
    if not exact:
        figures = {
            kind: describe(rows, m.value, m.by, exact=False)
            for kind, m in measures.items()
        }
    figures = figures or describe_together(rows, measures)
    return {
        kind: materialize(
            figures[kind].selectExpr(
                *measure.by, f"median AS {BASELINE_PREFIX}{kind}_median"
            )
        )
        for kind, measure in measures.items()
    }


def _compute_means(
    rows: DataFrame, kinds: list[str], columns: ProfileColumns, tally: DataFrame | None
) -> dict[str, DataFrame]:
    """Compute group means, clipped to each group's minimum and maximum.

    Floating-point error can make the mean of identical values differ from that value. Without
    clipping, the whole group could fall below (or above) its own mean, depending on row order.
    """
    if kinds and tally is None:
        group_cols = [key for kind in kinds for key in columns.keys_of(kind)]
        tally = materialize(
            rows.groupBy(group_cols).agg(*mean_aggregates(rows, columns))
        )

    def clipped_mean(kind: str, metric: str) -> Column:
        mean = try_divide(F.sum(f"sum_of_{metric}"), F.sum(f"count_of_{metric}"))
        clipped = clip(mean, F.min(f"min_of_{metric}"), F.max(f"max_of_{metric}"))
        return clipped.alias(f"{BASELINE_PREFIX}{kind}_{metric}")

    def build_baseline(kind: str) -> DataFrame:
        grouped = (
            coalesce_if_small(tally)
            .dropna(subset=columns.keys_of(kind))
            .groupBy(columns.keys_of(kind))
        )
        metrics = [
            metric
            for metric in _MEAN_METRICS_BY_DIMENSION[kind]
            if f"sum_of_{metric}" in tally.columns
        ]
        return materialize(
            grouped.agg(*[clipped_mean(kind, metric) for metric in metrics])
        )

    return {kind: build_baseline(kind) for kind in kinds}

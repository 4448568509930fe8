"""End-to-end study pipeline, from ingesting the three CSV sources to the counterfactual analysis."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from choicespark.frames import create_local_dataframe
from choicespark.models import top_scorers
from choicespark.models.multinomial import count_choices
from choicespark.models.shared_menu import SharedMenu
from choicespark.operators.admissions import choice_stats, school_stats
from choicespark.operators.choice_data import SAMPLE_SIZE, estimation_sample
from choicespark.operators.cohort import summary
from choicespark.operators.directory import canonical_schools
from choicespark.operators.distances import application_distance
from choicespark.operators.ordering import first_per_key
from choicespark.session import run_concurrently
from choicespark.sources.csv_delivery import LINE_TABLES, CsvSource
from choicespark.sources.tables import store
from choicespark.workspace import new_folder

Metrics = dict[str, float | None]


def admissions_study(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = SAMPLE_SIZE
) -> DataFrame:
    """Run the study on the CSV sources, write the results to ``out_dir``, and return the summary metrics.

    The sources are parsed once into typed tables, which downstream stages read concurrently. Each stage
    overwrites its own outputs, so an interrupted job can safely be rerun.
    """
    out_dir = out_dir or new_folder(spark, "admissions_study")
    csv_sources = run_concurrently(
        spark,
        [partial(CsvSource.open, spark, data_dir, table) for table in LINE_TABLES],
    )
    sources_by_table = dict(zip(LINE_TABLES, csv_sources))
    students, schools, districts = run_concurrently(
        spark,
        [
            partial(_ingest_table, csv_source, table, out_dir)
            for table, csv_source in sources_by_table.items()
        ],
    )
    stage_metrics = run_concurrently(
        spark,
        [
            lambda: summary(students, schools).first().asDict(),
            partial(_describe_schools, students, schools, out_dir),
            partial(_measure_distances, students, schools, districts, out_dir),
            partial(_fit_models, students, k, out_dir),
            partial(_quarantine_rejects, sources_by_table, out_dir),
        ],
    )
    metric_rows = [
        (metric, value)
        for metrics in stage_metrics
        for metric, value in metrics.items()
    ]
    return store(
        create_local_dataframe(
            spark, metric_rows, "metric STRING, value DOUBLE"
        ).coalesce(1),
        out_dir,
        "headline_figures",
    )


def _ingest_table(delivery: CsvSource, table: str, out_dir: str) -> DataFrame:
    records = delivery.first_of_each_id()
    if table == "districts":
        records = first_per_key(records, ["jssdistrict"], ["line_id"])
    return store(records.drop("line_id"), out_dir, table)


def _quarantine_rejects(deliveries: dict[str, CsvSource], out_dir: str) -> Metrics:
    rejected_dfs = [
        store(csv_source.rejected(), out_dir, f"rejected_{table}")
        for table, csv_source in deliveries.items()
    ]
    return {"n_rejected": sum(df.count() for df in rejected_dfs)}


def _describe_schools(students: DataFrame, schools: DataFrame, out_dir: str) -> Metrics:
    store(canonical_schools(schools), out_dir, "canonical_schools")
    store(school_stats(students), out_dir, "school_stats")
    return {
        "n_admitting_choices": store(
            choice_stats(students, schools), out_dir, "choice_stats"
        ).count()
    }


def _measure_distances(
    students: DataFrame, schools: DataFrame, districts: DataFrame, out_dir: str
) -> Metrics:
    distance_df = store(
        application_distance(students, schools, districts),
        out_dir,
        "application_distance",
    )
    return _collect_metrics(distance_df, mean_distance="avg(distance)")


def _fit_models(students: DataFrame, k: int, out_dir: str) -> Metrics:
    sample = store(
        estimation_sample(students, k, all_if_fewer=True).hint("rebalance"),
        out_dir,
        "estimation_sample",
    )
    chosen = sample.withColumnRenamed("choice_rev", "alt")
    mnl_metrics, clogit_metrics = run_concurrently(
        students.sparkSession,
        [
            partial(_fit_multinomial, chosen, out_dir),
            partial(_fit_conditional, chosen, out_dir),
        ],
    )
    return mnl_metrics | clogit_metrics


def _fit_multinomial(chosen: DataFrame, out_dir: str) -> Metrics:
    effects = store(
        top_scorers.multinomial_effects(count_choices(chosen, "score"), out_dir),
        out_dir,
        "mnl_effects",
    )
    return _collect_metrics(
        effects,
        n_sample="coalesce(sum(n_choosers), 0)",
        n_alts="count(*)",
        mnl_nll="max(nll)",
    )


def _fit_conditional(chosen: DataFrame, out_dir: str) -> Metrics:
    alt_stats = chosen.groupBy("alt").agg(
        count("*").alias("n_choosers"), F.max("rev_quality").alias("quality")
    )
    choice_set = SharedMenu.of(alt_stats)
    effects = store(
        top_scorers.conditional_effects(choice_set, out_dir), out_dir, "clogit_effects"
    )
    shares = store(
        top_scorers.counterfactual_shares(choice_set, out_dir),
        out_dir,
        "counterfactual_shares",
    )
    return _collect_metrics(effects, clogit_g="max(g)") | _collect_metrics(
        shares, counterfactual_g="max(g_after)"
    )


def _collect_metrics(table: DataFrame, **aggregates: str) -> Metrics:
    return dict(zip(aggregates, table.selectExpr(*aggregates.values()).first()))

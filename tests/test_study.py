"""End-to-end tests of the study and its CLI against SQL and brute-force references on independently parsed tables."""

import pytest

from choicespark import cli
from choicespark.plans import admissions_sql, geography_sql
from choicespark.plans.ingest_sql import parsed_lines
from choicespark.plans.study import admissions_study
from choicespark.sources import schemas
from choicespark.sources.csv_delivery import LINE_TABLES
from tests import brute_force
from tests.brute_force import select, without_one_sided
from tests.support import assert_tables_equal, configured, run_sql, write_tables


def parse_with_sql(data_dir, out_dir):
    """Parse raw lines with SQL, write deduplicated typed tables, and return their directory and the rejected line count."""
    tables, n_rejected = {}, 0
    for table, line_table in LINE_TABLES.items():
        schema = schemas.BY_TABLE[table]
        parse_sql = f"FROM {parsed_lines(line_table, schema)} WHERE line_no <> 1 ORDER BY line_id"
        parsed = run_sql(data_dir, parse_sql).to_pylist()
        records = [line for line in parsed if line["accepted"]]
        n_rejected += len(parsed) - len(records)
        for key in [
            schema.names[0],
            *(["jssdistrict"] if table == "districts" else []),
        ]:
            first_by_key = {}
            records = [
                record
                for record in records
                if first_by_key.setdefault(record[key], record) is record
            ]
        tables[table] = records
    return write_tables(out_dir, **tables), n_rejected


def expected_metrics(typed_dir):
    choosers = without_one_sided(select(typed_dir, "SELECT alt, score FROM choosers"))
    alts, _, multinomial = brute_force.multinomial(choosers)
    clogit_sample = select(
        typed_dir,
        "SELECT alt, quality FROM choosers JOIN alt_intake USING (alt) WHERE quality IS NOT NULL",
    )
    counterfactual_sample = [
        (alt, quality) for alt, quality in clogit_sample if "Others" not in alt
    ]
    return {
        **run_sql(typed_dir, admissions_sql.ADMISSIONS_SUMMARY).to_pylist()[0],
        "n_admitting_choices": len(run_sql(typed_dir, admissions_sql.CHOICE_STATS)),
        "mean_distance": select(typed_dir, "SELECT avg(distance) FROM located")[0][0],
        "n_sample": len(choosers),
        "n_alts": len(alts),
        "mnl_nll": multinomial.nll,
        "clogit_g": brute_force.fit_shared_menu(clogit_sample).coefficients.item(),
        "counterfactual_g": brute_force.fit_shared_menu(
            counterfactual_sample
        ).coefficients.item(),
    }


def test_rerun_overwrites_metrics_and_outputs(spark, empty_dir, awkward_dir, tmp_path):
    out_dir = tmp_path / "out"
    empty_metrics = dict(admissions_study(spark, empty_dir, str(out_dir)).collect())
    assert empty_metrics == {
        metric: 0 if metric.startswith("n_") else None for metric in empty_metrics
    }

    metrics = dict(admissions_study(spark, awkward_dir, str(out_dir)).collect())
    typed_dir, n_rejected = parse_with_sql(awkward_dir, tmp_path / "typed")
    assert len(metrics) == len(empty_metrics) == 18
    assert metrics == pytest.approx(
        {**expected_metrics(typed_dir), "n_rejected": n_rejected}, nan_ok=True
    )

    reference_sql_by_table = {
        "canonical_schools": admissions_sql.CANONICAL_SCHOOLS,
        "school_stats": admissions_sql.SCHOOL_ADMISSION_STATS,
        "choice_stats": admissions_sql.CHOICE_STATS,
        "application_distance": geography_sql.APPLICATION_DISTANCE,
    }
    for table, reference_sql in reference_sql_by_table.items():
        assert_tables_equal(
            spark.read.parquet(f"{out_dir}/{table}.parquet"),
            run_sql(typed_dir, reference_sql),
        )
    for table in (
        "estimation_sample",
        "mnl_effects",
        "clogit_effects",
        "counterfactual_shares",
        "rejected_students",
    ):
        assert not spark.read.parquet(f"{out_dir}/{table}.parquet").isEmpty()


def test_cli_runs_study_on_csv_files(spark, sample_dir, tmp_path, capsys):
    for table, line_table in LINE_TABLES.items():
        csv_dir = tmp_path / "in" / f"{table}.csv"
        csv_dir.mkdir(parents=True)
        lines_by_file_sql = f"SELECT file_name, list(raw_line ORDER BY line_no) FROM {line_table} GROUP BY file_name"
        for file_name, lines in select(sample_dir, lines_by_file_sql):
            (csv_dir / file_name).write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )

    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        options = ["--out-dir", f"{tmp_path}/out", "--save", f"{tmp_path}/figures"]
        cli.main(["admissions_study", f"{tmp_path}/in", *options])
    assert "counterfactual_g" in capsys.readouterr().out
    typed_dir, n_rejected = parse_with_sql(sample_dir, tmp_path / "typed")
    metrics = dict(spark.read.parquet(f"{tmp_path}/figures").collect())
    assert metrics == pytest.approx(
        {**expected_metrics(typed_dir), "n_rejected": n_rejected}
    )

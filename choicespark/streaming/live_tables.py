"""Streaming table definitions. Each public function returns a ``LiveTable`` that is ready to run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from choicespark.frames import create_local_dataframe
from choicespark.functions.ranked_lists import slot_columns, get_slot_numbers
from choicespark.operators.admissions import CHOICE, choice_intake
from choicespark.operators.applications import school_admissions
from choicespark.operators.choice_data import SAMPLE_SIZE, choosers
from choicespark.operators.distances import LocationLookup
from choicespark.operators.lookup import Lookup
from choicespark.operators.ordering import top_k_with_ties
from choicespark.operators.revisions import new_register, register_changes
from choicespark.session import run_concurrently
from choicespark.sources.csv_delivery import CsvSource
from choicespark.sources.versioned import AppendOnlyTable, KeyedTable, OrderedTable
from choicespark.streaming.runner import (
    LiveTable,
    build_append_writer,
    deduplicate_stream,
    build_update_writer,
)
from choicespark.workspace import checkpoint

_SECONDS_PER_DAY = 86_400


def typed_records(source: CsvSource, out_dir: str, table_name: str) -> LiveTable:
    """Ingest a CSV stream, dropping duplicates however late they arrive. Rejected rows go to a separate table."""
    records = deduplicate_stream(source.accepted().drop("line_id"))
    target = AppendOnlyTable(records.sparkSession, f"{out_dir}/{table_name}")
    target.append(_empty_table_like(records), 0)
    writers = [
        build_update_writer(
            records, target, f"{out_dir}/progress/{table_name}", target.append
        ),
        build_append_writer(source.rejected(), out_dir, f"rejected_{table_name}"),
    ]
    return LiveTable(records.sparkSession, writers, target.read)


def placements(
    students: DataFrame, schools: DataFrame, districts: DataFrame, out_dir: str
) -> LiveTable:
    """Enrich each streamed student's placement with its school and distance. Lookup data is read once per run.

    Each micro-batch is joined as a static DataFrame, so that skewed school keys can be detected and salted.
    """
    locations = LocationLookup(schools, districts, "schoolname", "sssdistrict")
    admitted = school_admissions(students).select("student_id", *CHOICE, "jssdistrict")
    target = AppendOnlyTable(students.sparkSession, f"{out_dir}/placements")

    def append_batch(batch: DataFrame, version: int) -> None:
        columns = (
            "student_id",
            *CHOICE,
            "schoolname",
            "sssdistrict",
            "jssdistrict",
            "distance",
        )
        target.append(locations.locate(batch).select(*columns), version)

    append_batch(_empty_table_like(admitted), 0)
    writer = build_update_writer(
        admitted, target, f"{out_dir}/progress/placements", append_batch
    )
    return LiveTable(students.sparkSession, [writer], target.read)


def choice_stats(students: DataFrame, out_dir: str) -> LiveTable:
    """Maintain the size, cutoff and quality of each choice. Each micro-batch upserts only the changed choices."""
    updates = choice_intake(students)
    target = KeyedTable(students.sparkSession, f"{out_dir}/choice_stats", CHOICE)
    target.replace(_empty_table_like(updates), 0)
    writer = build_update_writer(
        updates, target, f"{out_dir}/progress/choice_stats", target.upsert
    )
    return LiveTable(students.sparkSession, [writer], target.read)


def daily_revisions(revisions: DataFrame, out_dir: str) -> LiveTable:
    """Count revisions, withdrawals and distinct revised students by UTC revision date.

    Streaming does not support distinct aggregations, so each row is unpivoted into a revision event and a
    student event. These events are deduplicated before being added to the stored counts.
    """
    events = revisions.selectExpr(
        f"date_from_unix_date(int(floor(unix_seconds(revised_at) / {_SECONDS_PER_DAY}))) AS revision_day",
        "stack(2, if(withdrawn, 'withdrawal', 'correction'), revision_id, 'student', student_id) AS (kind, id)",
    )

    def count_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("revision_day").agg(
            expr("count_if(kind <> 'student') AS n_revisions"),
            expr("count_if(kind = 'withdrawal') AS n_withdrawals"),
            expr("count_if(kind = 'student') AS n_students"),
        )

    def apply_batch(batch: DataFrame, version: int) -> None:
        target.add(count_by_day(batch), version)

    target = KeyedTable(
        revisions.sparkSession, f"{out_dir}/daily_revisions", ["revision_day"]
    )
    target.replace(_empty_table_like(count_by_day(events)), 0)
    writer = build_update_writer(
        deduplicate_stream(events),
        target,
        f"{out_dir}/progress/daily_revisions",
        apply_batch,
    )
    return LiveTable(revisions.sparkSession, [writer], target.read)


def top_scorers(students: DataFrame, out_dir: str, k: int = SAMPLE_SIZE) -> LiveTable:
    """Maintain the running top k choosers by score, including ties.

    The score threshold never decreases, so the stored rows are the only state needed.
    """
    incoming = choosers(students)
    target = KeyedTable(students.sparkSession, f"{out_dir}/top_scorers", ["student_id"])
    target.replace(_empty_table_like(incoming), 0)

    def apply_batch(batch: DataFrame, version: int) -> None:
        candidates = batch.unionByName(target.read())
        target.replace(
            top_k_with_ties(candidates, "score", k, all_if_fewer=True).hint(
                "rebalance"
            ),
            version,
        )

    writer = build_update_writer(
        incoming, target, f"{out_dir}/progress/top_scorers", apply_batch
    )
    return LiveTable(students.sparkSession, [writer], target.read)


def first_choice_demand(
    students: DataFrame, revisions: DataFrame, out_dir: str
) -> LiveTable:
    """Maintain first-choice counts per school, initialised from ``students`` and updated by streamed revisions.

    A narrow state table holds each student's first choice, and a micro-batch reads only the key ranges covering
    its students. Overwritten records are subtracted from the counts and new ones are added. The counts are written
    last and everything is derived from the previous version, so replaying the batch recovers from a failure
    between the two writes.
    """
    spark = students.sparkSession
    state = OrderedTable(spark, f"{out_dir}/first_choices", "student_id")
    demand = KeyedTable(spark, f"{out_dir}/first_choice_demand", ["schoolcode"])
    first_school = coalesce(
        *slot_columns("schoolcode", get_slot_numbers(students))
    ).alias("schoolcode")
    initial = new_register(students.select("student_id", first_school))
    run_concurrently(
        spark,
        [
            partial(state.replace, initial, 0),
            partial(demand.replace, _sum_deltas(_first_choice_deltas(initial, 1)), 0),
        ],
    )

    def apply_batch(batch: DataFrame, version: int) -> None:
        previous_state = state.around(batch, version - 1)
        changes = checkpoint(register_changes(previous_state, batch))
        state.upsert(changes, version)
        overwritten = Lookup(changes.select("student_id"), "student_id").attach(
            previous_state, "left_semi"
        )
        demand.add(
            _sum_deltas(
                _first_choice_deltas(changes, 1).union(
                    _first_choice_deltas(overwritten, -1)
                )
            ),
            version,
            delete_where="n_first = 0",
        )

    incoming = revisions.select(
        "student_id", first_school, "revision_id", "revised_at", "withdrawn"
    )
    writer = build_update_writer(
        incoming, demand, f"{out_dir}/progress/first_choice_demand", apply_batch
    )
    return LiveTable(spark, [writer], demand.read)


def _first_choice_deltas(first_choices: DataFrame, sign: int) -> DataFrame:
    active = first_choices.filter("NOT withdrawn AND schoolcode IS NOT NULL")
    return active.selectExpr(
        "schoolcode", f"{sign} AS n_first", f"nvl2(revision_id, {sign}, 0) AS n_revised"
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("schoolcode").agg(
        F.sum("n_first").alias("n_first"), F.sum("n_revised").alias("n_revised")
    )


def _empty_table_like(stream: DataFrame) -> DataFrame:
    return create_local_dataframe(stream.sparkSession, [], stream.schema)

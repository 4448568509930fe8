"""Loading deliveries of unknown layout. All lines, the corrupt ones too, are made up for the tests."""

from choicespark.plans.ingest import load_csv_inferred
from choicespark.sources.csv_inferred import InferredCsvSource
from tests.support import assert_rows, create_input_df


def test_infers_narrowest_type_that_fits_all_column_values(spark):
    values_by_type = {
        "INT": ["2147483647", " -2147483648 ", "+007", '"5"', "", "  ", "NA", " NA "],
        "BIGINT": ["2147483648", "-2147483649", "-9223372036854775808"],
        "DOUBLE": ["9223372036854775808", "1.", "-.5", "1e3", "1.5E-400"],
        "STRING": [
            "1e999",
            "NaN",
            "Infinity",
            "\t1",
            "1d",
            "0x1p3",
            "٣",
            '"12,5"',
            '"1\n"',
            ".",
            "-",
            "na",
        ],
    }
    fields = [field for values in values_by_type.values() for field in values]
    lines = [",".join([value] * len(fields)) for value in ["", *["1"] * 500]] + [
        ",".join(fields)
    ]
    lines_df = create_input_df(
        spark,
        "student_lines",
        [(n, "a.csv", n, line) for n, line in enumerate(lines, start=1)],
    )
    columns = InferredCsvSource.of(lines_df.repartition(4)).columns
    assert [column.data_type for column in columns] == [
        data_type for data_type, values in values_by_type.items() for _ in values
    ]
    assert [column.name for column in columns] == [
        f"V{position + 1}" for position in range(len(fields))
    ]


def test_files_with_reordered_extra_and_missing_columns_load_by_name(spark, tmp_path):
    lines_by_file = {
        "a.csv": [
            '"","name","x"',
            "1,Ann,-0.0",
            '2," NA ",NA',
            ",name,x",
            "3,cut",
            '4,"open,1',
        ],
        "b.csv": [
            "x,X,V1,line_id,a `b`.c",
            "0,3000000000,5,,NA",
            "0,3000000000,5,,NA",
            " 2 ,,6,,t",
        ],
        "c.csv": ["twice,twice", "1,2"],
        "d.csv": ["unused"],
    }
    (tmp_path / "survey.csv").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / "survey.csv" / name).write_text("\n".join(lines))

    report_df = load_csv_inferred(
        spark, str(tmp_path), str(tmp_path / "out"), tables="survey"
    )
    expected = [
        ("V1", "INT", 0, 4),
        ("X", "BIGINT", 3, 1),
        ("a `b`.c", "STRING", 4, 1),
        ("line_id", "INT", 5, 0),
    ]
    expected += [
        ("name", "STRING", 3, 2),
        ("unused", "INT", 5, 0),
        ("x", "DOUBLE", 1, 2),
    ]
    assert_rows(
        report_df,
        [
            ("survey", name, data_type, 5, *counts)
            for name, data_type, *counts in expected
        ],
    )

    stored_df = spark.read.parquet(f"{tmp_path}/out/survey.parquet")
    assert stored_df.columns == [
        "line_id",
        "V1",
        "name",
        "x",
        "X_2",
        "line_id_2",
        "a `b`.c",
        "unused",
    ]
    expected_rows = [
        (2, 1, "Ann", 0, None),
        (3, 2, " NA ", None, None),
        (8, 5, None, 0, 3e9),
        (9, 5, None, 0, 3e9),
    ]
    assert sorted(row[:5] for row in stored_df.collect()) == [
        *expected_rows,
        (10, 6, None, 2, None),
    ]

    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_survey.parquet")
    expected_reasons = [
        ("a.csv", 4, "repeated_header"),
        ("a.csv", 5, "wrong_field_count"),
        ("a.csv", 6, "broken_quoting"),
    ]
    expected_reasons += [
        ("c.csv", 1, "no_usable_header"),
        ("c.csv", 2, "no_usable_header"),
    ]
    assert_rows(
        rejected_df.selectExpr("right(file_name, 5)", "line_no", "reason"),
        expected_reasons,
    )

"""DuckDB reference queries for the jobs in ``ingest``."""

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from choicespark.plans.common_sql import COMMON_CTES
from choicespark.sources import schemas

_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _parse_field_sql(position: int, field: StructField) -> str:
    raw_expr = f"fields[{position}]"
    if field.dataType == StringType():
        return f"nullif({raw_expr}, 'NA') AS {field.name}"
    number_pattern = (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if field.dataType == DoubleType()
        else "[0-9]+"
    )
    cast_expr = f"TRY_CAST(trim({raw_expr}) AS {field.dataType.simpleString()})"
    return f"CASE WHEN regexp_full_match({raw_expr}, ' *[+-]?{number_pattern} *') THEN {cast_expr} END AS {field.name}"


def parsed_lines(lines: str, schema: StructType) -> str:
    """Build a subquery that parses each raw line into typed fields and an ``accepted`` flag."""
    return f"""(
    SELECT line_id, file_name, line_no, {", ".join(_parse_field_sql(*field) for field in enumerate(schema, start=1))},
           coalesce(line_no <> 1 AND NOT regexp_matches(raw_line, '[\\r\\n]')
                    AND regexp_full_match(raw_line || ',', '({_FIELD},)*')
                    AND len(fields) = {len(schema)} AND {schema.names[0]} IS NOT NULL, false) AS accepted
    FROM (
        SELECT *, [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                   FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD},', 1)] AS fields
        FROM {lines}
    ))"""


def _audit_sql(lines: str, schema: StructType) -> str:
    return f"""
    SELECT '{lines}' AS source, file_name, count(*) AS n_lines, count(*) FILTER (line_no = 1) AS n_headers,
           count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (line_no <> 1 AND NOT accepted) AS n_rejected,
           count(*) FILTER (accepted AND line_id > first_line) AS n_repeated
    FROM (
        SELECT *, min(line_id) OVER (PARTITION BY accepted, {schema.names[0]}) AS first_line
        FROM {parsed_lines(lines, schema)}
    ) GROUP BY file_name"""


def _inferred_columns(lines: str) -> str:
    return rf"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(raw_line || ',', '({_FIELD},)*') THEN
            [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
             FOR field IN regexp_extract_all(raw_line || ',', '{_FIELD},', 1)] END AS fields
        FROM {lines}
    ), headers AS (
        SELECT *, list_transform(fields, lambda name, place: if(name = '', 'V' || place, name)) AS names
        FROM split WHERE line_no = 1 QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_id) = 1
    ), named AS (
        SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place
        FROM headers WHERE len(list_distinct(names)) = len(names)
    ), cells AS (
        SELECT name, line.line_id, line.fields[place] AS field, nullif(nullif(trim(field, ' '), ''), 'NA') AS digits
        FROM named LEFT JOIN split line ON line.file_name = named.file_name
            AND len(line.fields) = len(named.fields) AND line.fields <> named.fields
    ), fitted AS (
        SELECT *, regexp_full_match(digits, '[+-]?[0-9]+') AS is_whole, CASE
            WHEN digits IS NULL OR is_whole AND TRY_CAST(digits AS INT) IS NOT NULL THEN 1
            WHEN is_whole AND TRY_CAST(digits AS BIGINT) IS NOT NULL THEN 2
            WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(TRY_CAST(digits AS DOUBLE)) THEN 3
            ELSE 4 END AS fit
        FROM cells
    ), typed AS (
        SELECT *, CASE kind WHEN 4 THEN nullif(field, 'NA') WHEN 3 THEN CAST(TRY_CAST(digits AS DOUBLE) + 0 AS VARCHAR)
            ELSE CAST(TRY_CAST(digits AS BIGINT) AS VARCHAR) END AS value
        FROM (SELECT *, max(fit) OVER (PARTITION BY name) AS kind FROM fitted)
    )
    SELECT '{lines}' AS source, name AS column_name, ['INT', 'BIGINT', 'DOUBLE', 'STRING'][kind] AS data_type,
           count(line_id) AS n_rows, count(line_id) - count(value) AS n_null, count(DISTINCT value) AS n_distinct
    FROM typed GROUP BY name, kind)"""


def _format_field_sql(field: StructField) -> str:
    if field.dataType == StringType() or field.name == "student_id":
        return f"""coalesce('"' || replace(CAST({field.name} AS VARCHAR), '"', '""') || '"', 'NA')"""
    return f"coalesce(CAST({field.name} AS VARCHAR), 'NA')"


LOAD_STUDENTS_CSV = f"""
SELECT * EXCLUDE (file_name, line_no, accepted) FROM {parsed_lines("student_lines", schemas.STUDENTS)} WHERE accepted
"""

LOAD_SCHOOLS_CSV = f"""
SELECT * EXCLUDE (file_name, line_no, accepted) FROM {parsed_lines("school_lines", schemas.SCHOOLS)} WHERE accepted
"""

LOAD_CSV_INFERRED = " UNION ALL ".join(
    map(_inferred_columns, ["student_lines", "school_lines", "district_lines"])
)

CSV_MULTILINE_ROUND_TRIP = "SELECT * FROM documents"

CSV_LOAD_AUDIT = f"""
{_audit_sql("student_lines", schemas.STUDENTS)}
UNION ALL {_audit_sql("school_lines", schemas.SCHOOLS)}
UNION ALL {_audit_sql("district_lines", schemas.DISTRICTS)}
"""

EXPORT_STUDENTS_CSV = f"""
SELECT student_id, concat_ws(',', {", ".join(map(_format_field_sql, schemas.STUDENTS))}) AS record FROM students
"""

VALIDATE_STUDENTS = f"""{COMMON_CTES}
SELECT student_id, 'no_school' AS issue FROM slots GROUP BY student_id HAVING count(schoolcode) = 0
UNION SELECT student_id, 'list_gap' FROM school_slots WHERE nth < slot
UNION SELECT student_id, 'half_pair' FROM slots
      WHERE schoolcode IS NOT NULL AND coalesce(program, '') = '' OR schoolcode IS NULL AND program <> ''
UNION SELECT student_id, 'repeated_choice' FROM complete_slots
      GROUP BY student_id, schoolcode, program HAVING count(*) > 1
UNION SELECT student_id, 'unknown_school' FROM school_slots ANTI JOIN schools USING (schoolcode)
UNION SELECT student_id, 'unknown_district' FROM students ANTI JOIN districts USING (jssdistrict)
UNION SELECT student_id, 'unknown_district' FROM students WHERE jssdistrict = ''
UNION SELECT student_id, 'bad_rank' FROM students WHERE rankplace NOT IN (1, 2, 3, 4, 5, 6, 99)
UNION SELECT student_id, 'placed_in_empty_slot' FROM slots WHERE slot = rankplace AND schoolcode IS NULL
UNION SELECT student_id, 'placed_without_score' FROM slots WHERE slot = rankplace AND score IS NULL
"""

DUPLICATE_FORMS = f"""
SELECT student_id, min(student_id) OVER (PARTITION BY {", ".join(schemas.STUDENTS.names[1:])}) AS first_student_id
FROM students
WHERE coalesce(schoolcode1, schoolcode2, schoolcode3, schoolcode4, schoolcode5, schoolcode6) IS NOT NULL
QUALIFY student_id > first_student_id
"""

UNMATCHED_DISTRICTS = r"""
SELECT jssdistrict, count(*) AS n_students,
       (SELECT CASE WHEN count(DISTINCT listed.jssdistrict) = 1 THEN max(listed.jssdistrict) END
        FROM districts listed
        WHERE listed.jssdistrict <> ''
          AND regexp_replace(lower(listed.jssdistrict), '[^\pL\pN]', '', 'g')
              = regexp_replace(lower(students.jssdistrict), '[^\pL\pN]', '', 'g')) AS suggestion
FROM students ANTI JOIN districts USING (jssdistrict)
WHERE jssdistrict <> '' GROUP BY jssdistrict
"""

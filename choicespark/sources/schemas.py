"""Declared schemas of the input tables. The first column of each is its row identifier."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The choice slots on the application form, numbered from 1.
FORM_SLOTS = range(1, 7)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_STUDENT_RECORD = {
    "score": IntegerType(),
    "attr1": IntegerType(),
    "attr2": IntegerType(),
    **{f"schoolcode{slot}": LongType() for slot in FORM_SLOTS},
    **{f"program{slot}": StringType() for slot in FORM_SLOTS},
    "jssdistrict": StringType(),
    "rankplace": IntegerType(),
}

STUDENTS = _build_schema(student_id=LongType(), **_STUDENT_RECORD)
SCHOOLS = _build_schema(
    school_row_id=LongType(),
    schoolname=StringType(),
    schoolcode=LongType(),
    sssdistrict=StringType(),
    ssslong=DoubleType(),
    ssslat=DoubleType(),
)
DISTRICTS = _build_schema(
    district_id=LongType(),
    jssdistrict=StringType(),
    point_x=DoubleType(),
    point_y=DoubleType(),
)
STUDENT_REVISIONS = _build_schema(
    revision_id=LongType(),
    student_id=LongType(),
    revised_at=TimestampType(),
    withdrawn=BooleanType(),
    **_STUDENT_RECORD,
)
CHOICE_SETS = _build_schema(
    chooser_id=LongType(),
    alt=StringType(),
    quality=DoubleType(),
    distance=DoubleType(),
    chosen=IntegerType(),
)
MNL_COEFS = _build_schema(alt=StringType(), intercept=DoubleType(), slope=DoubleType())
CLOGIT_COEFS = _build_schema(alt=StringType(), intercept=DoubleType())
DOCUMENTS = _build_schema(
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
LINES = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    line_no=IntegerType(),
    raw_line=StringType(),
)

BY_TABLE = {
    "students": STUDENTS,
    "schools": SCHOOLS,
    "districts": DISTRICTS,
    "student_revisions": STUDENT_REVISIONS,
    "choice_sets": CHOICE_SETS,
    "mnl_coefs": MNL_COEFS,
    "clogit_coefs": CLOGIT_COEFS,
    "student_lines": LINES,
    "school_lines": LINES,
    "district_lines": LINES,
    "documents": DOCUMENTS,
}

"""Reader for delimited text extracts of CRM deals."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, to_csv, when

from closebook.functions.money import CENTS
from closebook.functions.sql import literal, build_select_list
from closebook.sources.schemas import TABLE_SCHEMAS, to_ddl

DEAL_FIELDS = TABLE_SCHEMAS["crm_opportunities"]

# RFC 4180 in UTF-8: a header line, quotes doubled inside quoted fields, whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Patterns for strings that cast losslessly to each type. Spark's parsers are too lenient: they
# read "12,50" as 1250, round off a third decimal place, and accept a bare year as a timestamp.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "BOOLEAN": "(?i:true|false)",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": _DATE_PATTERN
    + r"[T ]\d\d:\d\d:\d\d(\.\d{1,6}0*)?(Z|[+-]\d\d(:?\d\d)?)?",
    CENTS: r"[+-]?(\d+\.?|\d*\.\d\d?0*)",
}


def read_deal_extract(
    spark: SparkSession, path: str, delimiter: str = ","
) -> DataFrame:
    """Read CSV files with the deal schema, adding ``source_file`` and ``raw_record`` columns.

    ``raw_record`` holds the text of a malformed record with its original field values, and is null
    for valid records. An empty field is read as null and a quoted empty field as the empty string.
    A header that does not match the schema fails the action that reads the file. Fields may contain
    line breaks, so files are not splittable and read parallelism depends on the file count.
    """
    records = spark.read.options(**CSV_DIALECT).csv(
        path,
        schema=to_ddl(dict.fromkeys([*DEAL_FIELDS, "raw_record"], "STRING")),
        sep=delimiter,
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="raw_record",
        # Spark also reads a quoted empty field as null unless nullValue is a non-empty sentinel.
        nullValue=uuid4().hex,
    )
    casts = {
        name: _strict_cast_sql(name, dtype)
        for name, dtype in DEAL_FIELDS.items()
        if dtype != "STRING"
    }
    parsed = records.selectExpr(
        *build_select_list(DEAL_FIELDS, casts),
        f"struct({', '.join(DEAL_FIELDS)}) AS written",
        "raw_record",
        "_metadata.file_path AS source_file",
    )
    cast_failures = (f"{name} IS NULL AND written.{name} IS NOT NULL" for name in casts)
    raw_csv = to_csv("written", {**CSV_DIALECT, "sep": delimiter})
    raw_record = coalesce("raw_record", when(expr(" OR ".join(cast_failures)), raw_csv))
    return parsed.withColumn("raw_record", raw_record).drop("written")


def _strict_cast_sql(column: str, dtype: str) -> str:
    pattern = literal(rf"^{_TYPE_PATTERNS[dtype]}\z")
    return f"IF({column} RLIKE {pattern}, try_cast({column} AS {dtype}), NULL)"

"""Parse and validate the raw lines of uploaded CSV statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendloom.plans.lineage import materialize
from spendloom.plans.lookup import attach
from spendloom.sources.ledger_csv import CSV_DIALECT
from spendloom.sources.schemas import STATEMENT_SCHEMA

SKIPPED, GOOD, BAD = "skipped", "good", "bad"

# Spark's CSV reader and casts accept unclosed quotes, exponents and partial dates, so these
# patterns enforce stricter formats.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(STATEMENT_SCHEMA) - 1}}}\z"
)
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONEY_PATTERN = r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"
_FORMAT_PATTERNS = {
    "txn_date": _ISO_DATE_PATTERN,
    "amount": _MONEY_PATTERN,
    "budget_allocated": _MONEY_PATTERN,
}


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's typed fields, its ``status`` and, if it is invalid, the ``reason``.

    Headers and blank lines are skipped. The reason is the first check that fails, out of
    ``shape``, ``date``, ``category``, ``amount`` and ``budget``. Only invalid lines keep their text.
    """
    text = F.col("line_text")
    is_skipped = (F.col("line_no") == 1) | text.isNull() | (F.trim(text) == "")
    string_schema = ", ".join(f"{name} string" for name in STATEMENT_SCHEMA.names)
    fields = F.when(
        ~is_skipped & text.rlike(_RECORD_PATTERN),
        F.from_csv(text, string_schema, CSV_DIALECT),
    )
    # The explode blocks predicate pushdown, so filters on the status do not re-parse the CSV.
    return validate_fields(
        lines_df.withColumn("fields", F.explode(F.array(fields))), is_skipped
    )


def validate_fields(
    records_df: DataFrame, is_skipped: Column | bool = False
) -> DataFrame:
    """Like ``validate_lines``, for records already split into ``fields`` (null if malformed)."""
    is_skipped = F.lit(is_skipped)
    typed_df = records_df.withColumns(
        {name: _parse_field(name) for name in STATEMENT_SCHEMA.names}
    )
    reason = (
        F.when(is_skipped, None)
        .when(F.col("fields").isNull(), "shape")
        .when(F.col("txn_date").isNull(), "date")
        .when(F.col("category").isNull(), "category")
        .when(F.col("amount").isNull(), "amount")
        .when(
            F.isnull("budget_allocated") & F.isnotnull("fields.budget_allocated"),
            "budget",
        )
    )
    status = (
        F.when(is_skipped, SKIPPED).when(F.col("reason").isNull(), GOOD).otherwise(BAD)
    )
    invalid_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    validated_df = typed_df.withColumn("reason", reason).drop("fields")
    return validated_df.withColumns({"status": status, "line_text": invalid_text})


def _parse_field(name: str) -> Column:
    field = F.col("fields")[name]
    if name not in _FORMAT_PATTERNS:
        return field
    return F.when(
        field.rlike(_FORMAT_PATTERNS[name]),
        field.try_cast(STATEMENT_SCHEMA[name].dataType),
    )


def good_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that contain a valid transaction."""
    return validated_df.filter(F.col("status") == GOOD)


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that fail validation."""
    return validated_df.filter(F.col("status") == BAD)


def rejected_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each invalid line with its reason, account and file name, so its owner can fix it."""
    invalid_df = bad_lines(validate_lines(lines_df)).select(
        "file_id", "line_no", "reason", "line_text"
    )
    enriched_df = attach(
        materialize(invalid_df),
        files_df.select("file_id", "account_id", "file_name"),
        ["file_id"],
    )
    return enriched_df.select(
        "file_id", "line_no", "account_id", "file_name", "reason", "line_text"
    )

"""Read and write ledger CSV files: a header, seven purchase fields and, in exports, the account."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spendloom.sources.outputs import reserve_table_path
from spendloom.sources.schemas import BUDGET_PLANS_SCHEMA, STATEMENT_SCHEMA
from spendloom.sources.storage import join_path

HEADER = (
    "transaction_id",
    "date",
    "category",
    "vendor",
    "amount",
    "payment_method",
    "budget_allocated",
)

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limit file size: values may contain line breaks, so the files are not splittable.
ROWS_PER_FILE = 1_000_000

LABEL_PREFIX = "TXN-"

_EXPORT_FOLDER = "ledger_csv"
_READ_OPTIONS = {**CSV_DIALECT, "header": True, "multiLine": True}
_FILE_SCHEMA = StructType(
    [StructField(name, field.dataType) for name, field in zip(HEADER, STATEMENT_SCHEMA)]
)
_EXPORT_SCHEMA = StructType([*_FILE_SCHEMA, StructField("account_id", LongType())])


def write_export(
    numbered_df: DataFrame, output_dir: str, compression: str = "none"
) -> str:
    """Overwrite ``output_dir/ledger_csv`` with the numbered transactions and return its path."""
    export_df = numbered_df.select(*STATEMENT_SCHEMA.names, "account_id").toDF(
        *_EXPORT_SCHEMA.names
    )
    options = {
        **CSV_DIALECT,
        "header": True,
        "emptyValue": "",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    path = reserve_table_path(numbered_df.sparkSession, output_dir, _EXPORT_FOLDER)
    export_df.write.mode("overwrite").options(**options).csv(
        path, compression=compression
    )
    return path


def read_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read an export written by ``write_export``. Empty strings are read as null."""
    return _to_numbered_transactions(
        _read_csv(spark, join_path(output_dir, _EXPORT_FOLDER), _EXPORT_SCHEMA)
    )


def read_statement(spark: SparkSession, path: str, account_id: int = 0) -> DataFrame:
    """Read a published export, or a seven-field statement CSV as the ledger of ``account_id``."""
    return _to_numbered_transactions(
        _read_csv(spark, path, _layout(spark, path)), account_id
    )


def read_records(spark: SparkSession, path: str, account_id: int = 0) -> DataFrame:
    """Read an export or statement CSV with its fields as raw strings, for validation.

    Return ``account_id, position, fields, line_text``. ``position`` is the transaction number for
    exports and a monotonically increasing ID otherwise. ``fields`` is null if a record has the
    wrong number of fields, or if an export record has no valid transaction number or account ID.
    """
    columns = _layout(spark, path).names
    string_schema = StructType(
        [StructField(name, StringType()) for name in [*columns, "unparsed"]]
    )
    raw_df = _read_csv(
        spark,
        path,
        string_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="unparsed",
    )
    account_col = F.lit(account_id)
    position_col = F.monotonically_increasing_id()
    if "account_id" in columns:
        account_col = F.col("account_id")
        position_col = parse_label_number("transaction_id")
    is_well_formed = (
        F.isnull("unparsed") & F.isnotnull("account_id") & F.isnotnull("position")
    )
    fields = F.struct(
        *(F.col(old).alias(new) for old, new in zip(HEADER, STATEMENT_SCHEMA.names))
    )
    return (
        raw_df.withColumn(
            "line_text",
            F.coalesce("unparsed", F.to_csv(F.struct(*columns), CSV_DIALECT)),
        )
        .withColumn("account_id", account_col.try_cast("bigint"))
        .withColumn("position", position_col.try_cast("bigint"))
        .select(
            "account_id",
            "position",
            F.when(is_well_formed, fields).alias("fields"),
            "line_text",
        )
    )


def read_plan(spark: SparkSession, path: str) -> DataFrame:
    """Read a budget plan: ``category,monthly_budget``, with an optional leading ``account_id``."""
    has_account_id = "account_id" in _read_header(spark, path)
    return _read_csv(
        spark, path, BUDGET_PLANS_SCHEMA if has_account_id else BUDGET_PLANS_SCHEMA[1:]
    )


def parse_label_number(label_col: str) -> Column:
    """Extract the numeric suffix of a label such as ``TXN-0012``, as a string."""
    return F.substr(label_col, F.lit(len(LABEL_PREFIX) + 1))


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def _layout(spark: SparkSession, path: str) -> StructType:
    return _EXPORT_SCHEMA if "account_id" in _read_header(spark, path) else _FILE_SCHEMA


def _to_numbered_transactions(df: DataFrame, account_id: int = 0) -> DataFrame:
    account_col = (
        F.col("account_id") if "account_id" in df.columns else F.lit(account_id)
    )
    return df.select(account_col.cast("bigint"), *HEADER).toDF(
        "account_id", *STATEMENT_SCHEMA.names
    )


def _read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a CSV, failing on a header mismatch and, by default, on malformed values."""
    strict_options = {"mode": "FAILFAST", "enforceSchema": False}
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS | strict_options | options)
        .csv(path)
    )

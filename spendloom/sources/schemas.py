"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from spendloom.functions.money import AMOUNT_TYPE


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# budget_allocated is the category's monthly budget, denormalized onto each of its transactions.
_PURCHASE_FIELDS = {
    "txn_date": DateType(),
    "category": StringType(),
    "vendor": StringType(),
    "amount": AMOUNT_TYPE,
    "payment_method": StringType(),
    "budget_allocated": AMOUNT_TYPE,
}
PURCHASE_COLUMNS = tuple(_PURCHASE_FIELDS)

# Rows with the same transaction_id are exact duplicates, including posted_at.
LEDGER_SCHEMA = _build_schema(
    transaction_id=LongType(),
    account_id=LongType(),
    **_PURCHASE_FIELDS,
    posted_at=TimestampNTZType(),
)

# One record of a ledger CSV; txn_label holds its sequence number within the account.
STATEMENT_SCHEMA = _build_schema(txn_label=StringType(), **_PURCHASE_FIELDS)

ACCOUNTS_SCHEMA = _build_schema(
    account_id=LongType(), opened_on=DateType(), monthly_cap=AMOUNT_TYPE
)

BUDGET_PLANS_SCHEMA = _build_schema(
    account_id=LongType(), category=StringType(), monthly_budget=AMOUNT_TYPE
)

CORRECTIONS_SCHEMA = _build_schema(
    change_id=LongType(),
    transaction_id=LongType(),
    account_id=LongType(),
    changed_at=TimestampNTZType(),
    is_delete=BooleanType(),
    **_PURCHASE_FIELDS,
)

STATEMENT_FILES_SCHEMA = _build_schema(
    file_id=LongType(),
    account_id=LongType(),
    file_name=StringType(),
    uploaded_at=TimestampNTZType(),
)

STATEMENT_LINES_SCHEMA = _build_schema(
    line_id=LongType(),
    file_id=LongType(),
    line_no=IntegerType(),
    line_text=StringType(),
)

TABLE_SCHEMAS = {
    "spend_ledger": LEDGER_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "budget_plans": BUDGET_PLANS_SCHEMA,
    "ledger_corrections": CORRECTIONS_SCHEMA,
    "statement_files": STATEMENT_FILES_SCHEMA,
    "statement_lines": STATEMENT_LINES_SCHEMA,
}

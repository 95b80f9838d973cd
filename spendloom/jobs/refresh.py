"""Full refresh: publish the ledger, then build all downstream outputs from the published data.

Each stage's folder has a ``_status`` marker file. It is set to "running" before any data is
written, and records the input version once the stage's last table is complete. Partial output is
therefore never mistaken for finished output, and a rerun skips finished stages unless the input
has changed.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendloom.functions.money import cast_to_total, coalesce_zero, total
from spendloom.jobs import analytics
from spendloom.jobs.ledger import publish_ledger
from spendloom.operators.ledger import numbered_to_ledger
from spendloom.plans.parts import small_tasks
from spendloom.sources.outputs import write_table
from spendloom.sources.schemas import LEDGER_SCHEMA
from spendloom.sources.storage import join_path, read_marker, write_marker
from spendloom.sources.tables import read_ledger, read_table, table_path

STAGES = ("publish", *analytics.ANALYSES)

_TEXT_COLUMNS = ("category", "vendor", "payment_method")
_RUNNING = "running"
_FINISHED = "finished for input "


def full_refresh(
    spark: SparkSession, data_dir: str, output: str, compression: str = "gzip"
) -> list[str]:
    """Bring every stage's folder in ``output`` up to date. Returns the stages that had to run.

    ``compression`` is the codec for the CSV files, which when uncompressed are larger than all
    the other outputs.
    """
    finished_status = _FINISHED + _compute_input_version(spark, data_dir)

    def write_status(stage: str, status: str = finished_status) -> None:
        write_marker(spark, _status_path(output, stage), status)

    pending = [
        stage
        for stage, status in _read_statuses(spark, output).items()
        if status != finished_status
    ]
    for stage in pending:
        write_status(stage, _RUNNING)
    publish_dir = join_path(output, "publish")
    if "publish" in pending:
        # CSV cannot distinguish empty strings from nulls, so normalise them before counting rows.
        empty_to_null = {
            name: F.nullif(F.col(name), F.lit("")) for name in _TEXT_COLUMNS
        }
        source_df = read_ledger(spark, data_dir).withColumns(empty_to_null)
        export_df = publish_ledger(source_df, publish_dir, compression)
        # Parse the CSV once into Parquet so that downstream stages benefit from column pruning.
        with small_tasks(spark):
            write_table(numbered_to_ledger(export_df), publish_dir, "ledger")
        write_status("publish")

    if pending_analyses := [stage for stage in pending if stage != "publish"]:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(
            join_path(publish_dir, "ledger")
        )
        plans = read_table(spark, data_dir, "budget_plans")
        analytics.analyse_ledger(
            ledger, plans, output, pending_analyses, finished=write_status
        )
    return pending


def validate_refresh_complete(spark: SparkSession, output: str) -> None:
    """Raise ``RuntimeError`` unless every stage has finished for the same input version."""
    statuses = _read_statuses(spark, output)
    if len(set(statuses.values())) > 1 or not statuses["publish"].startswith(_FINISHED):
        raise RuntimeError(f"the refresh in {output} is not complete: {statuses}")


def control_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return row counts and spend per account and stage, for reconciling a completed refresh."""
    validate_refresh_complete(spark, output)

    def read_output(stage: str, table: str) -> DataFrame:
        return spark.read.parquet(join_path(output, stage, table))

    stage_outputs = {
        "publish": (read_output("publish", "ledger"), "amount"),
        "report": (read_output("report", "trend"), "spent"),
        "anomalies": (read_output("anomalies", "daily_scores"), "amount"),
        "forecast": (read_output("forecast", "category_forecasts"), F.lit(None)),
        "dashboard": (read_output("dashboard", "month"), "spent"),
    }
    combined_df = reduce(
        DataFrame.union,
        (
            df.select(
                "account_id",
                F.lit(stage).alias("stage"),
                cast_to_total(spend_col).alias("spent"),
            )
            for stage, (df, spend_col) in stage_outputs.items()
        ),
    )
    stage_aggs = []
    for stage in STAGES:
        in_stage = F.col("stage") == stage
        spent = total(F.when(in_stage, F.col("spent")))
        stage_aggs.append(
            F.struct(
                F.lit(stage).alias("stage"),
                F.count_if(in_stage).alias("row_count"),
                (spent if stage == "forecast" else coalesce_zero(spent)).alias("spent"),
            )
        )
    account_totals = combined_df.groupBy("account_id").agg(
        F.array(*stage_aggs).alias("controls")
    )
    return account_totals.select("account_id", F.inline("controls"))


def _status_path(output: str, stage: str) -> str:
    return join_path(output, stage, "_status")


def _read_statuses(spark: SparkSession, output: str) -> dict[str, str]:
    return {
        stage: read_marker(spark, _status_path(output, stage)) or "" for stage in STAGES
    }


def _compute_input_version(spark: SparkSession, data_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = [table_path(data_dir, name) for name in ("spend_ledger", "budget_plans")]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(files.agg(digest).first()[0])

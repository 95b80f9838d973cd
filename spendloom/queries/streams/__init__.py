"""Queries that replay a stored table through each streaming job in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from spendloom.sources.storage import new_work_folder
from spendloom.sources.tables import read_ledger, read_table
from spendloom.streaming.anomalies import DailyAnomalies, TransactionAlerts
from spendloom.streaming.ingest import LedgerIngest, StatementLoad

NUM_MICRO_BATCHES = 3

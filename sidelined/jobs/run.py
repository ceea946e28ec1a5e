"""Run context and helpers shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sidelined.operators.rows import ValidationResult
from sidelined.plans.cleaning import DEFAULT_AS_OF
from sidelined.plans.crawl import SITE
from sidelined.sinks.warehouse import Transaction, Warehouse
from sidelined.sources.catalog import Catalog
from sidelined.storage import get_scratch_dir
from sidelined.threads import side_by_side

AS_OF_SETTING = "spark.sidelined.asOf"


def get_as_of_date(spark: SparkSession) -> date:
    """Read the reference date for ages and open injuries from the Spark config, since queries take no parameters."""
    return date.fromisoformat(spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF.isoformat()))


@dataclass(frozen=True)
class RunContext:
    """The source catalog, target warehouse and parameters of one run.

    ``as_of`` is the reference date for ages and open injuries, and ``site`` is the base URL for
    relative links. With ``strict``, an unparseable cell fails the cleaning job.
    """

    sources: Catalog
    warehouse: Warehouse
    as_of: date = DEFAULT_AS_OF
    site: str = SITE
    strict: bool = False

    @classmethod
    def in_scratch(cls, spark: SparkSession, data_dir: str) -> RunContext:
        """Create a context that reads from ``data_dir`` and publishes to a new warehouse in the scratch directory."""
        warehouse = Warehouse(spark, get_scratch_dir(spark).new_child().path)
        return cls(Catalog(spark, data_dir), warehouse, get_as_of_date(spark))

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark


def quarantine_of(table: str) -> str:
    """Return the name of the quarantine table for rows rejected from ``table``."""
    return f"quarantine_{table}"


def replace_with_quarantine(
    transaction: Transaction, table: str, result: ValidationResult
) -> DataFrame:
    """Overwrite a table with the accepted rows and its quarantine table with the rejected rows."""
    with side_by_side(result.accepted.sparkSession) as submit:
        submit(transaction.replace, quarantine_of(table), result.rejected)
        return transaction.replace(table, result.accepted)

"""The warehouse built from the raw sales and stock tables.

Staging relations are lazy projections; the three numbered marts are
materialised as they are built (their keys need a fixed order), so every
report reads stored mart rows instead of recomputing the chain.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loomledger.operators import marts, reports, staging
from loomledger.plans.loading import read_raw
from loomledger.session import materialize
from loomledger.sources import store

MART_NAMES = ("dim_date", "dim_customer", "dim_product", "fact_sales")
STAGING_NAMES = ("stg_sales", "stg_stock")
REPORT_NAMES = ("monthly_revenue", "top_products", "customer_segments", "size_distribution", "daily_sales_trend")
EXPORT_ORDER = ("monthly_revenue", "top_products", "customer_segments", "size_distribution", "daily_sales_trend",
                "dim_date", "dim_customer", "dim_product", "fact_sales")


@dataclass
class Warehouse:
    """Relations of the warehouse, each built on first use."""

    raw_sales: DataFrame
    raw_stock: DataFrame
    match_style: bool = False

    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stg_sales(self.raw_sales)

    @cached_property
    def stg_stock(self) -> DataFrame:
        return staging.stg_stock(self.raw_stock)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(marts.date_spine(SparkSession.active()))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return marts.dim_customer(self.stg_sales)

    @cached_property
    def products(self) -> DataFrame:
        """Numbered products with sizes as staged."""
        return marts.numbered_products(self.stg_sales, self.stg_stock)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.products)

    def _fact_lines(self) -> DataFrame:
        return marts.fact_lines(self.stg_sales, self.dim_date, self.dim_customer,
                                self.products if self.match_style else self.dim_product, match_style=self.match_style)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(self._fact_lines())

    @property
    def fact_lines(self) -> DataFrame:
        """Fact rows for aggregates, which need no sale_id: the fact if it exists already, else its rows unnumbered."""
        return self.__dict__["fact_sales"] if "fact_sales" in self.__dict__ else self._fact_lines()

    @cached_property
    def monthly_revenue(self) -> DataFrame:
        return reports.monthly_revenue(self.fact_lines, self.dim_date)

    @cached_property
    def daily_sales_trend(self) -> DataFrame:
        return reports.daily_sales_trend(self.fact_lines, self.dim_date)

    @cached_property
    def top_products(self) -> DataFrame:
        return reports.top_products(self.dim_product)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return reports.customer_segments(self.dim_customer)

    @cached_property
    def size_distribution(self) -> DataFrame:
        return reports.size_distribution(self.fact_lines)

    def relation(self, name: str) -> DataFrame:
        """A relation by name: raw tables, staging, marts or reports."""
        if name == "sales_transactions":
            return self.raw_sales
        if name == "stock_inventory":
            return self.raw_stock
        return getattr(self, name)

    def replace(self, name: str, df: DataFrame) -> None:
        """Use ``df`` for relation ``name`` from now on (e.g. a mart read back from storage).

        Relations built later read the replacement.
        """
        self.__dict__[name] = df

    def store_reports(self) -> Warehouse:
        """Compute each report once and keep its rows, for jobs that read them several times.

        Such jobs read the fact too. It is stored first, so its joins run once and not for every report.
        """
        self.relation("fact_sales")
        for name in REPORT_NAMES:
            self.replace(name, materialize(self.relation(name)))
        return self


class StoredWarehouse(Warehouse):
    """A warehouse that opens each raw table when it is first needed, so that one missing table spoils only what reads it."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    @cached_property
    def raw_sales(self) -> DataFrame:
        return self._read("sales_transactions")

    @cached_property
    def raw_stock(self) -> DataFrame:
        return self._read("stock_inventory")


def open_warehouse(version: store.Version) -> Warehouse:
    """A stored warehouse: its raw tables and marts as they are in ``version``, staging and reports built from them."""
    warehouse = StoredWarehouse(lambda table: read_raw(version, table))
    for name in MART_NAMES:
        if version.folders(name):
            warehouse.replace(name, version.read(name))
    return warehouse

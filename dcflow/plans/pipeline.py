"""Lazy construction of the cleaned and processed tables from a folder of extracts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dcflow.operators import cleaning, facts, fulfillment
from dcflow.sources.tables import read_raw


@dataclass
class Clean:
    """The six cleaned input tables."""

    orders: DataFrame
    delivery: DataFrame
    inventory: DataFrame
    network: DataFrame
    users: DataFrame
    skus: DataFrame


def clean_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Clean:
    return Clean(
        orders=cleaning.clean_order_lines(read_raw(spark, data_dir, "order_lines", fmt)),
        delivery=cleaning.clean_delivery(read_raw(spark, data_dir, "delivery", fmt)),
        inventory=cleaning.clean_inventory(read_raw(spark, data_dir, "inventory", fmt)),
        network=cleaning.clean_network(read_raw(spark, data_dir, "network", fmt)),
        users=cleaning.clean_users(read_raw(spark, data_dir, "users", fmt)),
        skus=cleaning.clean_skus(read_raw(spark, data_dir, "skus", fmt)),
    )


class Processed:
    """Processed tables built lazily from the cleaned ones; each plan is built once."""

    def __init__(self, clean: Clean, strict: bool = True):
        self.clean = clean
        self.strict = strict

    @cached_property
    def delivery_summary(self) -> DataFrame:
        return facts.delivery_summary(self.clean.delivery)

    @cached_property
    def order_line_fact(self) -> DataFrame:
        c = self.clean
        return facts.order_line_fact(c.orders, c.users, c.skus, self.delivery_summary, strict=self.strict)

    @cached_property
    def lookups(self) -> facts.NetworkLookups:
        return facts.network_lookups(self.clean.network, strict=self.strict)

    @cached_property
    def stocked_lines(self) -> DataFrame:
        return facts.line_stock(self.order_line_fact, self.clean.inventory, self.lookups)

    @cached_property
    def order_line_with_inventory(self) -> DataFrame:
        return facts.order_line_with_inventory(self.stocked_lines)

    @cached_property
    def assignment_candidates(self) -> DataFrame:
        return facts.assignment_candidates(self.stocked_lines)

    @cached_property
    def fulfillment_measures(self) -> DataFrame:
        return fulfillment.fulfillment_measures(self.order_line_with_inventory)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "delivery_summary": self.delivery_summary,
            "order_line_fact": self.order_line_fact,
            "order_line_with_inventory": self.order_line_with_inventory,
            "assignment_candidates": self.assignment_candidates,
        }


def processed(spark: SparkSession, data_dir: str, strict: bool = True) -> Processed:
    return Processed(clean_tables(spark, data_dir), strict=strict)

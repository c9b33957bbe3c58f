"""Shared CLI options and the stores and settings built from them."""

import argparse
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfworks.functions.documents import shop_value, typed_value
from shelfworks.functions.text import collated_key, unicode_key
from shelfworks.model import BOOK_COLLECTION, FEED, FIELDS, TOPIC_PREFIX, Namespace
from shelfworks.operators.conform import CleaningRules
from shelfworks.operators.messages import topic_name
from shelfworks.plans.warehouse.load import WarehouseLoader
from shelfworks.sources import kafka
from shelfworks.sources.jdbc import JdbcStore
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.store import Store
from shelfworks.sources.topics import TopicFolder
from shelfworks.streaming.runner import StreamRunner

DATABASE = "jdbc"
BATCH_SIZE = 1_000_000

_LOCATION_HELP = {
    "source": "folder with the input tables",
    "topics": "folder of published messages",
    "staging": f"folder of the staging table, or '{DATABASE}' for STAGING_JDBC_URL",
    "warehouse": f"folder of the six tables, or '{DATABASE}' for WAREHOUSE_JDBC_URL",
    "quarantine": "folder for refused rows",
    "target": "folder for the job's output",
    "checkpoint": "folder in which the job keeps its position",
}


class Options:
    """Fluent builder that adds groups of options to a command's parser."""

    def __init__(self, parser: argparse.ArgumentParser):
        self.parser = parser

    def locations(self, *names: str) -> Self:
        for name in names:
            self.parser.add_argument(
                f"--{name}", required=True, help=_LOCATION_HELP[name]
            )
        return self

    def stream(self) -> Self:
        self.parser.add_argument(
            "--follow", action="store_true", help="keep waiting for input"
        )
        return self.locations("checkpoint")

    def collection(self) -> Self:
        self.parser.add_argument("--database", default=BOOK_COLLECTION.database)
        self.parser.add_argument("--collection", default=BOOK_COLLECTION.collection)
        self.parser.add_argument(
            "--prefix", default=TOPIC_PREFIX, help="start of topic names"
        )
        return self

    def feed(self) -> Self:
        source_group = self.parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--topics", help=_LOCATION_HELP["topics"])
        source_group.add_argument(
            "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
        )
        source_group.add_argument("--source", help=f"folder with the table {FEED.name}")
        return self.collection().stream().batches()

    def batches(self) -> Self:
        self.parser.add_argument(
            "--batch-size",
            type=int,
            default=BATCH_SIZE,
            help="most rows to commit at a time",
        )
        return self

    def loading(self) -> Self:
        self.parser.add_argument(
            "--unicode-skus",
            action="store_true",
            help="take SKUs like 'Đ1' and 'đ1' for one book",
        )
        return self

    def cleaning(self) -> Self:
        self.parser.add_argument(
            "--member",
            action="append",
            default=[],
            type=_parse_member_mapping,
            metavar="COLUMN=NAME",
            help="read a staging column from a document member of another name",
        )
        self.parser.add_argument(
            "--shop-numbers",
            action="store_true",
            help="read '85.000 đ' as 85000 and '4,5' as 4.5",
        )
        return self


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed arguments for a command."""

    spark: SparkSession
    given: argparse.Namespace

    def folder(self, option_name: str) -> ParquetStore:
        location = getattr(self.given, option_name)
        if location == DATABASE:
            raise ValueError(f"This job needs a folder as --{option_name}.")
        return ParquetStore(self.spark, location)

    def store(self, option_name: str) -> Store:
        if getattr(self.given, option_name) == DATABASE:
            return JdbcStore.from_environment(self.spark, option_name)
        return self.folder(option_name)

    def topics(self) -> TopicFolder:
        return TopicFolder(self.spark, self.given.topics)

    def feed(self) -> DataFrame:
        topic = topic_name(self.namespace(), self.given.prefix)
        if self.given.kafka:
            return kafka.read_feed(
                self.spark, self.given.kafka, topic, self.given.batch_size
            )
        if self.given.topics:
            return self.topics().stream(topic)
        return self.folder("source").stream(FEED)

    def loader(self) -> WarehouseLoader:
        default_normalizer = collated_key if self.given.warehouse == DATABASE else None
        normalize_sku = unicode_key if self.given.unicode_skus else default_normalizer
        return WarehouseLoader(
            self.store("warehouse"), self.folder("quarantine"), normalize_sku
        )

    def run(self) -> StreamRunner:
        return StreamRunner(
            self.given.checkpoint, self.given.follow, vars(self.given).get("batch_size")
        )

    def namespace(self) -> Namespace:
        return Namespace(self.given.database, self.given.collection)

    def rules(self) -> CleaningRules:
        parse_value = shop_value if self.given.shop_numbers else typed_value
        return CleaningRules(dict(self.given.member), parse_value)


def _parse_member_mapping(option: str) -> tuple[str, str]:
    column, _, member_name = option.partition("=")
    if column not in FIELDS or not member_name:
        raise argparse.ArgumentTypeError(
            f"expected one of {', '.join(FIELDS)}, '=' and a name"
        )
    return column, member_name

"""Catalogue table definitions: schemas, keys and load order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Maximum length of every string column except the description, which is unbounded.
MAX_TEXT_LENGTH = 255
DESCRIPTION_COLUMN = "mo_ta"


@dataclass(frozen=True)
class Namespace:
    """The fully qualified name of a collection in the document store."""

    database: str
    collection: str


# The collection the crawler writes to, and the prefix of its change data capture (CDC) topics.
BOOK_COLLECTION = Namespace("BookStore_Crawler_Full", "BookList")
TOPIC_PREFIX = "my_mongo_topic_"

# Change events are ordered by log position. Snapshot documents are numbered upwards from this
# value, so they sort before all change events.
SNAPSHOT_ORIGIN = -(2**63)

# Maximum number of messages per batch.
MESSAGES_PER_BATCH = 1_000


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with Spark SQL types, and primary and foreign keys."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    parents: Mapping[str, Table] = field(default_factory=dict)

    @property
    def schema(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def bounded_text(self) -> list[str]:
        """The string columns subject to ``MAX_TEXT_LENGTH``."""
        return [name for name in self.of_type("string") if name != DESCRIPTION_COLUMN]

    def of_type(self, *data_types: str) -> list[str]:
        """Return the names of the columns with any of the given types."""
        return [
            name for name, data_type in self.columns.items() if data_type in data_types
        ]

    def casts(self) -> list[str]:
        """Return SQL expressions that cast each column to its declared type, in schema order."""
        return [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]

    def plus(self, **columns: str) -> Table:
        """Return a copy with additional columns, which are null in rows written without them."""
        return replace(self, columns={**self.columns, **columns})

    def rejects(self) -> Table:
        """Return this table's quarantine table: all of its columns plus a rejection reason."""
        return Table(
            f"{self.name}_rejected", {**self.columns, "reason": "string"}, self.key
        )


# Book fields captured by the crawler.
FIELDS = {
    "sku": "string",  # product code
    "ten_sach": "string",  # title
    "the_loai": "string",  # category
    "gia_moi": "double",  # selling price
    "gia_cu": "double",  # list price
    "giam_gia": "double",  # discount in percent
    "rating": "double",
    "review_count": "int",
    "ten_ncc": "string",  # supplier
    "ten_nxb": "string",  # publisher
    "nam_xb": "string",  # publication year
    "ten_tac_gia": "string",  # author
    "trong_luong": "string",  # weight
    "kich_thuoc": "string",  # size
    "so_trang": "int",  # pages
    "hinh_thuc": "string",  # binding
    "mo_ta": "string",  # description
}


def get_field_types(*names: str) -> dict[str, str]:
    """Return the name-to-type mapping for the given subset of ``FIELDS``."""
    return {name: FIELDS[name] for name in names}


# Fields stored in the book table; the other four are normalized into dimension tables.
BOOK_FIELDS = get_field_types(
    "sku",
    "ten_sach",
    "gia_moi",
    "gia_cu",
    "giam_gia",
    "rating",
    "review_count",
    "nam_xb",
    "kich_thuoc",
    "trong_luong",
    "so_trang",
    "hinh_thuc",
    "mo_ta",
)

DOCUMENTS = Table(
    "book_documents", {"doc_id": "string", "doc_json": "string"}, ("doc_id",)
)
CHANGE_LOG = Table(
    "change_log",
    {
        "event_seq": "bigint",
        "cluster_time": "timestamp",
        "operation_type": "string",
        "ns": "struct<db: string, coll: string>",
        "doc_id": "string",
        "full_document": "string",
        "update_description": "struct<updated_fields: string, removed_fields: array<string>>",
    },
)
FEED = Table(
    "feed_messages",
    {
        "feed_offset": "bigint",
        "msg_ts": "timestamp",
        "topic": "string",
        "msg_key": "string",
        "msg_value": "string",
    },
    ("feed_offset",),
)
STAGING = Table("cleaned_data", {"row_seq": "bigint", **FIELDS}, ("row_seq",))

AUTHORS = Table(
    "tac_gia", {"author_id": "bigint", "author_name": "string"}, ("author_id",)
)
SUPPLIERS = Table("nha_cung_cap", {"id": "bigint", "ten_ncc": "string"}, ("id",))
PUBLISHERS = Table("nha_xuat_ban", {"id": "bigint", "ten_nxb": "string"}, ("id",))
CATEGORIES = Table(
    "the_loai", {"the_loai_id": "bigint", "ten_the_loai": "string"}, ("the_loai_id",)
)
BOOKS = Table(
    "sach",
    {**BOOK_FIELDS, "nxb_id": "bigint", "ncc_id": "bigint", "tl_id": "bigint"},
    ("sku",),
    {"nxb_id": PUBLISHERS, "ncc_id": SUPPLIERS, "tl_id": CATEGORIES},
)
BRIDGE = Table(
    "sach_tac_gia",
    {"sku": "string", "author_id": "bigint"},
    ("sku", "author_id"),
    {"sku": BOOKS, "author_id": AUTHORS},
)

# Load order: parent tables are written before their children.
WAREHOUSE = (AUTHORS, SUPPLIERS, PUBLISHERS, CATEGORIES, BOOKS, BRIDGE)

# Unvalidated rows supplied by another loader for the book and bridge tables.
INCOMING_BOOKS = Table(
    "sach_incoming", {"row_no": "bigint", **BOOKS.columns}, ("row_no",)
)
INCOMING_PAIRS = Table("sach_tac_gia_incoming", BRIDGE.columns)

# Maps each merged author to the surviving author id and records the original spelling.
AUTHOR_MAP = Table(
    "author_id_map",
    {"author_id": "bigint", "kept_id": "bigint", "author_name": "string"},
    ("author_id",),
)

# Rows rejected during loads, and the corrections that editors have entered for them.
QUARANTINED = Table(
    "quarantined_rows", {"quarantine_id": "bigint", "reason": "string", **FIELDS}
)
FIXES = Table(
    "quarantine_fixes",
    {
        "fix_seq": "bigint",
        "quarantine_id": "bigint",
        "column_name": "string",
        "new_value": "string",
    },
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its source staging column and the foreign key that references it."""

    table: Table
    source: str
    child: Table
    link: str

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def id_column(self) -> str:
        return self.table.key[0]

    @property
    def name_column(self) -> str:
        return self.table.of_type("string")[0]


AUTHOR = Dimension(AUTHORS, "ten_tac_gia", BRIDGE, "author_id")
SUPPLIER = Dimension(SUPPLIERS, "ten_ncc", BOOKS, "ncc_id")
PUBLISHER = Dimension(PUBLISHERS, "ten_nxb", BOOKS, "nxb_id")
CATEGORY = Dimension(CATEGORIES, "the_loai", BOOKS, "tl_id")
BOOK_DIMENSIONS = (SUPPLIER, PUBLISHER, CATEGORY)
DIMENSIONS = (AUTHOR, *BOOK_DIMENSIONS)

"""Generate small edge-case versions of all input tables, within their key constraints.

One hot SKU and one hot document account for a third of the rows. The data also includes negative
and sparse sequence numbers, orphaned foreign keys, and NaN and infinite values. The malformed
messages and documents are synthetic.
"""

import json
import math
import random
import unicodedata
from pathlib import Path

from shelfworks import model
from shelfworks.model import FIELDS, Table
from tests.builders import (
    START_TIME,
    WATCHED_NAMESPACE,
    envelope,
    make_event_json,
    make_change_log_row,
    make_message,
)
from tests.support import write_table

INPUT_TABLES = (
    model.DOCUMENTS,
    model.CHANGE_LOG,
    model.FEED,
    model.STAGING,
    *model.WAREHOUSE,
    model.INCOMING_BOOKS,
    model.INCOMING_PAIRS,
    model.QUARANTINED,
    model.FIXES,
)

_LONG_STRINGS = ["x" * 255, "x" * 256, "📕" * 128, "📕" * 127 + "x", "ế" * 255]
_SKUS = [
    "",
    " ",
    "a1",
    "A1",
    "a1 ",
    " a1",
    "đ1",
    "Đ1",
    "o'1",
    "007",
    "7",
    "\uffee",
    "📕",
]
_SKUS += [f"s{number}" for number in range(70)]
_NAMES = [
    "",
    " ",
    "Lê An",
    "lê an",
    "LÊ  AN",
    "Lê\u00a0An ",
    "Le An",
    "Đỗ Chi",
    "do chi",
    "null",
]
_NAMES += [
    unicodedata.normalize("NFD", "Lê An"),
    "Lê An, Đỗ Chi",
    "Vũ Hà;Lê An ; ,Vũ Hà",
    ";",
]
_NAMES += [f"Tên {number}" for number in range(25)]
_WORDS = "mùa gió Đếm sao bến cũ Sổ tay (tập 2)".split()
_OVERSIZED_TEXT = "dài " * 9_000
_NON_FINITE = [math.nan, math.inf, -math.inf]
_TEXTS = {
    "nam_xb": [
        "2021",
        "2022",
        "2020",
        "03/2021",
        " 20 23",
        "123/2021",
        "21",
        "2021\n",
        "٢٠٢١",
        "",
    ],
    "trong_luong": [
        "350",
        "350 GR",
        "0,35 kg",
        "1.005KG",
        "1,2,3",
        ".5",
        "5.",
        "nặng",
        "350g\n",
    ],
    "kich_thuoc": [
        "20,5 x 14 cm",
        "24X16×2",
        "20",
        "1x2x3x4",
        "20 x 14 mm",
        "20.5x14CM",
        "",
    ],
    "hinh_thuc": ["Bìa Mềm", "bìa mềm", "Bìa Cứng", ""],
    "mo_ta": [
        "",
        'a "quoted"\nline\\',
        "sao bến cũ",
        "gió mùa sao",
        _OVERSIZED_TEXT,
        _OVERSIZED_TEXT + "dài ",
    ],
}
_NUMBERS = {
    "double": [0.0, -0.0, -5.0, 0.5, 4.5, 10.0, 25.0, 75.0, 90.5, 100.0, *_NON_FINITE],
    "int": [0, 1, 2, 7, 300, -4, 2**31 - 1, -(2**31)],
}
_JSON_NUMBERS = """
    12 12.0 -3 4.5 2147483648 true null [1] {} "12" "+7" "85.000" "1e3" ".5" "5." "NaN" "1f" "" "١٢"
    "-15%" "4,5" "1.234,5" "1.23.4" "12.0" {"$numberLong":"5"} {"$numberDouble":"Infinity"}
    {"$numberDecimal":"85.000"} {"$numberInt":5} {"$numberInt":"5","x":1} {"$date":"5"}
    "{\\"$numberInt\\":\\"5\\"}"
""".split() + ['" 42 "', '"85.000 đ"', '"(1.204 đánh giá)"', '{ "$numberInt" : " 6 " }']
_NON_OBJECT_JSON = ["", "null", "[]", '[{"sku": "s1"}]', '"text"']
_NON_OBJECT_JSON += ['{"sku": "s1"', '{"sku": "s1"} x', "{'a': 1}"]
_NAMESPACES = [None, {"db": "Shop", "coll": None}, {"db": None, "coll": "x"}]
_NAMESPACES += [{"db": "a/b", "coll": "c=%"}]
_NAMESPACES += [{**WATCHED_NAMESPACE, "coll": WATCHED_NAMESPACE["coll"].lower()}]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables with edge-case rows and return the folder path."""
    tables = _EdgeCaseGenerator(seed).tables()
    for table in INPUT_TABLES:
        write_table(folder, table, tables[table])
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write all input tables with no rows and return the folder path."""
    for table in INPUT_TABLES:
        write_table(folder, table, [])
    return str(folder)


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[Table, list]:
        records = [self.crawl() for _ in range(330)] + [{}]
        records += self.choices(records, k=60) + [{}]
        change_log = [self.change(seq) for seq in self.positions(300)]
        bridge_rows = {
            (self.sku() or "lost", self.randrange(-2, 34)) for _ in range(90)
        }
        return {
            model.STAGING: [
                {"row_seq": n, **row} for n, row in zip(self.positions(400), records)
            ],
            **{dimension.table: self.members() for dimension in model.DIMENSIONS},
            model.BOOKS: [
                {**self.book(), "sku": sku} for sku in self.sample(_SKUS, 50)
            ],
            model.BRIDGE: sorted(bridge_rows),
            model.INCOMING_BOOKS: [
                {"row_no": n, **self.book()} for n in self.positions(200)
            ],
            model.INCOMING_PAIRS: [(self.sku(), self.link()) for _ in range(200)],
            model.DOCUMENTS: [
                (f"d{n}", self.document()) for n in self.sample(range(90), 60)
            ],
            model.CHANGE_LOG: change_log + self.choices(change_log, k=40),
            model.FEED: [self.delivery(offset) for offset in self.positions(300)],
            **self.quarantine(),
        }

    def quarantine(self) -> dict[Table, list]:
        ids = self.positions(150)
        rows = [{"quarantine_id": n, "reason": "too_long", **self.crawl()} for n in ids]
        fixes = []
        for seq in self.positions(400):
            field = self.sometimes(0.3, ["sku"], self.choice(list(FIELDS)))
            numbers = [" 12 ", "4.5", "85.000 đ", "NaN", None]
            value = (
                self.value(field) if FIELDS[field] == "string" else self.choice(numbers)
            )
            row_id = self.sometimes(
                0.3, [ids[0], ids[0], None, 5_000], self.choice(ids)
            )
            fixes.append(
                (seq, row_id, self.sometimes(0.1, [None, "SKU", "other"], field), value)
            )
        return {
            model.QUARANTINED: rows + self.choices(rows, k=20),
            model.FIXES: fixes + self.choices(fixes, k=20),
        }

    def positions(self, count: int) -> list[int]:
        return [
            n * 10**12 if n % 9 == 0 else n
            for n in self.sample(range(-50, 2_000), count)
        ]

    def sometimes(
        self, probability: float, edge_cases: list, default: object
    ) -> object:
        return self.choice(edge_cases) if self.random() < probability else default

    def sku(self) -> str | None:
        return self.sometimes(
            0.05, [None], self.sometimes(1 / 3, ["hot"], self.choice(_SKUS))
        )

    def link(self) -> int | None:
        return self.sometimes(0.1, [None, 99], self.randrange(8))

    def value(self, field: str) -> object:
        if FIELDS[field] != "string":
            return self.sometimes(0.1, [None], self.choice(_NUMBERS[FIELDS[field]]))
        if field == "sku":
            default = self.sku()
        elif field == "ten_sach":
            title = " ".join(self.choices(_WORDS, k=self.randrange(16)))
            default = self.sometimes(0.3, _NAMES, title)
        else:
            default = self.choice(_TEXTS.get(field, _NAMES))
        return self.sometimes(
            0.08, [None], self.sometimes(0.015, _LONG_STRINGS, default)
        )

    def crawl(self) -> dict:
        return {field: self.value(field) for field in FIELDS}

    def book(self) -> dict:
        return {
            **self.crawl(),
            **{foreign_key: self.link() for foreign_key in model.BOOKS.parents},
        }

    def members(self) -> list[tuple]:
        return [
            (n, self.choice([None, None, *_NAMES]))
            for n in self.sample(range(-2, 34), 30)
        ]

    def document(self, field_probability: float = 0.9) -> str:
        fields = [field for field in FIELDS if self.random() < field_probability]
        fields += self.choices([*FIELDS], k=self.randrange(3))
        entries = [
            f"{json.dumps(self.respelled(key))} : {self.json_value(key)}"
            for key in fields
        ]
        entries += self.sometimes(
            0.3, [['"crawl": {"sku": "}", "pages": [1, {"a": "]"}]}']], []
        )
        self.shuffle(entries)
        return self.sometimes(0.08, _NON_OBJECT_JSON, f" {{{', '.join(entries)}}}\n")

    def respelled(self, field: str) -> str:
        with_kelvin_sign = field.replace("k", "\u212a")
        case_variants = [field.upper(), field.title(), field.title(), with_kelvin_sign]
        return self.sometimes(0.3, case_variants, field)

    def json_value(self, field: str) -> str:
        if FIELDS[field] != "string" or self.random() < 0.05:
            return self.choice(_JSON_NUMBERS)
        return json.dumps(self.value(field), ensure_ascii=self.random() < 0.5)

    def doc_id(self) -> str | None:
        default = self.sometimes(1 / 3, ["d1"], f"d{self.randrange(110)}")
        return self.sometimes(0.05, [None], default)

    def change(self, seq: int) -> dict:
        operations = ["insert", "update", "replace", "delete", "drop", "Insert"]
        operation = self.choices(operations, [8, 6, 2, 2, 1, 1])[0]
        field_probability = 0.2 if operation == "update" else 0.9
        document = self.sometimes(0.05, [None], self.document(field_probability))
        minutes = 30 * self.randrange(200) + self.sometimes(0.2, [1e-6 / 60, 7], 0)
        removed = self.choice(
            [None, [], ["MO_TA"], ["gia_moi", None, "other"], ["s\u212au"]]
        )
        ns = self.sometimes(0.15, _NAMESPACES, WATCHED_NAMESPACE)
        return make_change_log_row(
            seq, operation, self.doc_id(), document, minutes, removed, ns
        )

    def delivery(self, offset: int) -> dict:
        epoch_seconds = int(START_TIME.timestamp()) + self.choice(
            [0, 1, 3_599, 3_600, -86_400]
        )
        edge_case_overrides = [
            {"operationType": self.choice(["update", "INSERT", 5, None])},
            {"ns": self.choice([*_NAMESPACES, "text", {"db": 5, "coll": ["x"]}])},
            {
                "documentKey": self.choice(
                    [None, {"_id": "d1"}, {"_id": {"$oid": 5}}, {"_id": [1]}]
                )
            },
            {
                "clusterTime": self.choice(
                    [None, {"$timestamp": {"t": "5"}}, {"$timestamp": 5}]
                )
            },
            {
                "clusterTime": {
                    "$timestamp": {"t": self.choice([1.5, 10**15, -1, True])}
                }
            },
        ]
        overrides = {"clusterTime": {"$timestamp": {"t": epoch_seconds}}}
        overrides |= self.sometimes(0.3, edge_case_overrides, {})
        event = make_event_json(self.document(), self.doc_id(), **overrides)
        valid = envelope(event)
        invalid = [
            None,
            "",
            "<html>",
            valid[:-9],
            valid + "}",
            f"[{valid}]",
            envelope(event[:-1]),
        ]
        invalid += [envelope(None), envelope("42"), f'{{"payload": {event}}}']
        invalid += [valid.replace("pay", "Pay")]
        value = self.sometimes(0.15, invalid, valid)
        return make_message(
            offset, value, minutes=self.choice([0, 59.99, 60, 60.01, 500])
        )

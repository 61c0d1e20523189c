"""Fuzzed feeds, sampled from small pools of edge-case values to force duplicates and conflicts.

All personal data and corrupted text here are synthetic. The data is skewed: a third of the rows
belong to one customer.
"""

import random

from bankmart.sources.feeds import BASE_FEEDS
from tests.builders import contact, customer, make_update, holding, upload

_JUNK = [
    None,
    None,
    "",
    " ",
    "NaN",
    " undefined ",
    "???",
    "-9999",
    "999999999",
    "Other",
    "ERROR",
]
_CUSTOMERS = [
    *[customer(1)] * 20,
    *map(customer, range(2, 36)),
    *[
        " C000000002",
        "c000000003",
        "C000000004\n",
        "C00000005",
        "C٠٠٠٠٠٠٠٠٦",
        "\tC000000007",
    ],
]
_PRODUCTS = [
    *["P001", "P002", "P003"] * 3,
    "P004",
    "P005",
    "p004",
    " P002 ",
    "P077",
    "42",
    "-.5",
]
_CAMPAIGNS = [
    "CC2025",
    "CC2025",
    " cc2025",
    "SAV2025",
    "UPG2025",
    "x-1",
    "X-1",
    "QUIET",
]
_NAMES = [
    *[
        "Ana Li",
        "ANA LI ",
        "Ana Lii",
        "Ána Li",
        "Aan Li",
        "Ana  Li",
        "Ana L😀",
        "Ana L",
    ],
    *["o'hara, jo-ann", "Ζωη\tΚαρα", " Bo", 'Bo "B" Ek', "ｚ", "😀"],
    *["note " * 300 + "x", "note " * 300 + "y"],
]
_BIRTH_DATES = [
    "29/2/2000",
    "2000-02-29",
    "1/3/1990",
    "3/1/1990 0:00",
    "28-2-1985",
    "1/1/2030",
]
_DATES = [
    *[
        "1/2/2025",
        "01/02/2025",
        "2025-2-1",
        "2025/02/01",
        "1-2-2025",
        " 1/2/2025 9:05 ",
    ],
    *[
        "1/2/2025 23:59",
        "2/1/2025",
        "1/1/2025",
        "3/3/2025",
        "4/3/2025",
        "28/2/2025",
        "9/1/2025",
    ],
    *["13/1/2025 7:00", "1/13/2025", "29/2/2024", "3/2/2024", "2/2/2024", "1/3/2024"],
    *[
        "31/12/9999",
        "10/10/1582",
        "29/2/2025",
        "1/2/2025 24:00",
        "1/2/2025 9:5",
        "1/2/25",
    ],
    *[
        "2025-02-01 9:05",
        "1-2-2025 9:05",
        "1/2-2025",
        "1.2.2025",
        "1/2/2025\n",
        "1/1/0000",
    ],
]
_AMOUNTS = [
    *["1,012.50", "7.495", "-0.005", "+3", ".5", "5.", " 1,2,3 ", "60,000", "0.01", "0"]
    * 2,
    *[
        "-9,999.00",
        "999,999,999.0",
        "-9999.4",
        "9999999999.99",
        "9999999999.995",
        "6000000000",
    ],
    *["1e3", "$5", ".", "1 000", "5\t", "9" * 50],
]
_CHANNELS = ["App", " SMS", "sms", "Email", "Push", "Social"]
_STATUSES = ["YES", "YES", " yes ", "NO", "no", "maybe"]
_MALFORMED_LINES = ["", '"cut off', 'a,"odd"quote,b', '"a" ,b', '"a""', '"']
_EDGE_CASE_LINES = [
    " ",
    ",",
    '""',
    ' "a,b"',
    'a"b,c""d',
    '"""",NULL,"NULL",null',
    "#x,\\",
    "a\rb,c\nd",
]


def generate_fuzz_tables(seed: int) -> dict[str, list[dict]]:
    """Generate fuzzed rows for every raw table, keyed by table name."""
    fuzzer = _FuzzDataGenerator(seed)
    return {
        "customer_products": fuzzer.rows(fuzzer.holding, 500),
        "campaigns": fuzzer.rows(fuzzer.campaign, 20),
        "campaign_interactions": fuzzer.rows(fuzzer.contact, 900),
        "holding_updates": fuzzer.deliveries(fuzzer.holding, 300),
        "contact_updates": fuzzer.deliveries(fuzzer.contact, 400),
        "landing_lines": [
            *fuzzer.upload("customer_products", "plain.csv", fuzzer.holding, 200),
            *fuzzer.upload(
                "customer_products",
                "_50% a+b=ü/..:*.csv",
                fuzzer.holding,
                60,
                header="",
            ),
            *fuzzer.upload("campaigns", "campaigns.csv", fuzzer.campaign, 15),
            *fuzzer.upload(
                "campaign_interactions", ".hidden name.gz", fuzzer.contact, 200
            ),
            *fuzzer.upload(
                "campaign_interactions", "", fuzzer.contact, 50, header='"broken'
            ),
            *fuzzer.upload("campaign_interactions", "%41 ü+.csv", fuzzer.contact, 50),
            *upload("campaign_interactions", "header_only.csv", "a,b"),
            *upload("another feed", "ignored.csv", "a,b", '"cut off'),
        ],
        "campaign_holdouts": fuzzer.rows(fuzzer.holdout, 300),
    }


class _FuzzDataGenerator(random.Random):
    def cell(self, values: list[str]) -> str | None:
        return self.choice(_JUNK if self.random() < 0.15 else values)

    def holding(self) -> dict:
        return holding(
            self.cell(_CUSTOMERS),
            self.cell(_PRODUCTS),
            product_type=self.cell(["Card"]),
            product_name=self.cell(["Plan"]),
            acquisition_date=self.cell(_DATES),
            customer_name=self.cell(_NAMES),
            total_account_balance=self.cell(_AMOUNTS),
            total_liabilities=self.cell(_AMOUNTS),
            preferred_channel=self.cell(_CHANNELS + _JUNK),
            dob=self.cell(_BIRTH_DATES + [f"5/5/{self.randint(1950, 1960)}"]),
            city=self.cell(["Port Elm", "port elm ", "Ash-on-Sea", "Écluse", "a,b"]),
            gender=self.cell(["Female", "MALE", "Other"]),
            income=self.cell(_AMOUNTS),
            join_date=self.cell(_DATES),
            marital_status=self.cell(["Single", "Married", None]),
        )

    def campaign(self) -> dict:
        return {
            "campaign_id": self.cell(_CAMPAIGNS[:-1]),
            "campaign_name": self.cell([" Spring Drive", "Spring Drive", "Offer"]),
            "launch_date": self.cell(_DATES),
            "budget": self.cell(_AMOUNTS),
            "channel": self.cell(["Push,SMS", "app, sms ,,App,nan", "E-Mail", ","]),
            "status": self.cell(["Active", "on hold"]),
        }

    def contact(self) -> dict:
        return contact(
            self.cell([*_CUSTOMERS, customer(900)]),
            self.cell(_CAMPAIGNS),
            promotion_type=self.cell(_CHANNELS),
            sent_date=self.cell(_DATES),
            click_status=self.cell(_STATUSES),
            click_date=self.cell(_DATES),
        )

    def holdout(self) -> dict:
        return contact(
            self.cell(_CUSTOMERS), self.cell(_CAMPAIGNS), planned_date=self.cell(_DATES)
        )

    def rows(self, make_row, count: int) -> list[dict]:
        return self._with_copies([make_row() for _ in range(count)])

    def deliveries(self, make_row, count: int) -> list[dict]:
        return self._with_copies(
            [make_update(n, self.randrange(60), make_row()) for n in range(count)]
        )

    def upload(
        self, feed_name: str, file_name: str, make_row, count: int, header: str = "A,B"
    ) -> list[dict]:
        columns = next(feed.columns for feed in BASE_FEEDS if feed.name == feed_name)
        lines = [
            ",".join(self._field(row[column]) for column in columns)
            + self.choice(["", "", ",x"])
            for row in self.rows(make_row, count)
        ]
        return upload(
            feed_name,
            file_name,
            header,
            *lines,
            *_MALFORMED_LINES,
            *_EDGE_CASE_LINES,
            header,
        )

    def _field(self, text: str | None) -> str:
        if text is None:
            return self.choice(["", "NULL", '""', '"NULL"'])
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or self.random() < 0.2
            else text
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

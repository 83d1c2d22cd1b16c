"""Generate a small synthetic dataset of edge cases: ties, nulls, whitespace padding and malformed files.

Values are sampled from small pools to force key collisions and multi-row groups. The data meets only the
constraints of the real tables: unique ids, non-null key columns, and redeliveries that are exact duplicates.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from trialmill.model import DESCRIPTIVE_COLUMNS, EXPORT_COLUMNS, SCHEMAS, STATUSES

# ALPHA is outside the Basic Multilingual Plane, so in UTF-16 it is a surrogate pair and sorts before WIDE_TILDE.
ALPHA, WIDE_TILDE = "\U0001d6fc", "\uff5e"

TITLES = [
    "Alpha",
    "Alpha",
    "alpha",
    " Alpha\xa0",
    "Alpha|Beta",
    "Beta",
    "",
    " ",
    "N/A",
    "nan",
    "#1 \\ trial",
    "-12",
]
TITLES += [
    "2020",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "\u0130stanbul \u039f\u0394\u039f\u03a3",
]
TITLES += [
    ALPHA,
    WIDE_TILDE,
    "one two three four",
    "one two three four five",
    "Five, four, three, two, one!",
    "x" * 60,
]
SPONSORS = [
    "Org A",
    "Org A",
    "Org A",
    "org a ",
    "Org B",
    "Beta|Org A",
    "",
    "NULL",
    "H\xf4pital \\",
    ALPHA * 31,
]
CLASSES = [
    "OTHER",
    "OTHER",
    "INDUSTRY",
    "INDUSTRY",
    None,
    "",
    "NA",
    ALPHA * 50,
    "y" * 50 + "  ",
    "z" * 50 + "\t",
]
STATUS_VALUES = [
    *STATUSES,
    *["COMPLETED"] * 14,
    *["RECRUITING"] * 4,
    "completed",
    "COMPLETED ",
    "",
    "None",
    "q" * 51,
]
STUDY_TYPES = [*["INTERVENTIONAL"] * 6, "OBSERVATIONAL", "OBSERVATIONAL", ""]
PHASES = [
    "PHASE1",
    "PHASE2",
    "PHASE1, PHASE2",
    "NA",
    "N/A",
    "NOT_SPECIFIED",
    "Unknown",
    None,
]

VALID_DATES = "2020-01-01 2020-1-1 2020-01 2020 2026-02-19 2026-02-20 2024-02-29 1677-09-22 2262-04-11".split()
OUT_OF_RANGE_DATES = (
    "2023-02-29 2020-13 2020-00 1677-09-21 1677 2262-04-12 0000".split()
)
MALFORMED_DATES = [
    " 2020",
    "2020\n",
    "20200101",
    "2020-01-01T00",
    "\uff12\uff10\uff12\uff10",
    "2020-001",
]
DATE_STRINGS = [*VALID_DATES, *OUT_OF_RANGE_DATES, *MALFORMED_DATES, "", "NaN", None]
DATES = [
    None,
    None,
    None,
    date(1926, 2, 18),
    date(1926, 2, 19),
    date(2024, 12, 31),
    date(2025, 1, 31),
]
DATES += [date(2025, 3, 1), date(2025, 12, 31), date(2026, 1, 1)]
DATES += [date(2026, 2, 19), date(2026, 2, 20), date(2026, 3, 1)]

CONDITION_TOKENS = [
    "Gout",
    "GOUT",
    " gout\t",
    "go-ut",
    "Anemia",
    "Lymphoma",
    "B-Cell",
    "b cell",
    "MS",
    "\u0130b",
    "x",
    "",
]
CONDITION_TOKENS += [
    "\u3000",
    "---",
    "+++",
    "N/A",
    ALPHA * 2,
    f"{ALPHA}bc",
    f"{WIDE_TILDE}bc",
    "Caf\xe9",
    "cafe",
    "\x1fa b\x85",
]
CONDITION_NAMES = [
    "gout",
    "gout",
    "Gout ",
    "gout ",
    "anemia",
    "anemai",
    "anaemia",
    "nemia",
    "lymphoma",
    "b-cell",
    "",
    " ",
    "ms",
]
CONDITION_NAMES += [
    f"{ALPHA}bc",
    f"{WIDE_TILDE}bc",
    "loop 1",
    "into loop",
    "step 0",
    "step 17",
    "dead",
    "never used",
    "gout",
]
TERMS = dict.fromkeys(
    ["gout", "anemia", "abc", "m", "lymphoma, b-cell", "Gout ", "step 20"]
)
TERMS |= {
    "anaemia": "anemia",
    "gout, ms": "gout",
    "gout, ": "gout",
    "dead": "unlisted",
    "to dead": "dead",
}
TERMS |= {
    "self": "self",
    "loop 1": "loop 2",
    "loop 2": "loop 3",
    "loop 3": "loop 1",
    "into loop": "loop 2",
}
TERMS |= {f"step {index}": f"step {index + 1}" for index in range(20)}

REGISTRY_IDS = [*[f"RG{index}" for index in range(25)], "RG1 ", " RG2", "rg3", "", None]
CONTACTS = [
    "Ada Example",
    " ada example",
    "ADA EXAMPLE\xa0",
    "nobody@example.invalid",
    "",
    " ",
    None,
]

# Start of the daylight saving gap in much of North America, which must not affect timezone-naive timestamps.
BASE_TIMESTAMP = datetime(2026, 3, 8, 2)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


class EdgeCaseTableGenerator(random.Random):
    """Generate reproducible edge-case tables from a random seed."""

    def tables(self) -> dict[str, list[dict]]:
        export_rows = self.export()
        study_keys = list(dict.fromkeys(map(_study_key, export_rows)))[:90]
        condition_ids = [3 * index + 2 for index in range(len(CONDITION_NAMES))]
        links = {
            (
                self.choice(study_keys[5:]),
                self.choice(
                    [*condition_ids[:-2], condition_ids[-1], condition_ids[-1] + 1, 999]
                ),
            )
            for _ in range(220)
        }
        links |= {(study_keys[0], cid) for cid in condition_ids[:10]} | {
            (study_keys[1], cid) for cid in condition_ids[:11]
        }
        load_times = [BASE_TIMESTAMP, BASE_TIMESTAMP, None]
        return {
            "trials_raw": export_rows,
            "studies": [
                self.study() | {"study_key": key, "created_at": self.choice(load_times)}
                for key in study_keys[:80]
            ],
            "conditions": [
                {"id": cid, "condition_name": name, "created_at": BASE_TIMESTAMP}
                for cid, name in zip(condition_ids, CONDITION_NAMES)
            ],
            "study_conditions": [
                {"study_key": key, "condition_id": cid} for key, cid in sorted(links)
            ],
            "condition_terms": [
                {"term": term, "replaced_by": replacement}
                for term, replacement in TERMS.items()
            ],
            "registry_trials": [
                self.record() | {"record_id": index * 7} for index in range(90)
            ],
            "study_changes": self.changes(study_keys[70:]),
            "removal_requests": [
                self.request(request_id, study_keys, condition_ids)
                for request_id in range(14)
            ],
            "csv_files": self.deliveries("file_id", "received_at", self.csv_bodies()),
            "xml_files": self.deliveries("file_id", "received_at", self.xml_bodies()),
            "api_responses": self.deliveries(
                "response_id", "fetched_at", self.json_bodies()
            ),
            "sponsor_reports": [
                {
                    "report_id": report_id,
                    "org_name": self.maybe(self.study()["org_name"]),
                    "received_at": BASE_TIMESTAMP,
                }
                for report_id in range(40)
            ],
        }

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def study(self) -> dict:
        pools = [
            TITLES,
            [*TITLES, None],
            SPONSORS,
            CLASSES,
            ["SPONSOR"] * 8 + [None, "r" * 100, "r" * 101],
            STATUS_VALUES,
        ]
        pools += [
            STUDY_TYPES,
            PHASES,
            DATES,
            ["ADULT", "CHILD ADULT", "", None],
            ["TREATMENT", "null", None],
        ]
        values = dict(zip(DESCRIPTIVE_COLUMNS, map(self.choice, pools), strict=True))
        return values | {"enrollment": self.choice([None, None, 0, 12, -1, 2**31 - 1])}

    def condition_list(self) -> str | None:
        tokens = self.choices(CONDITION_TOKENS, k=self.choice([1, 1, 2, 3, 5, 30]))
        return self.maybe(
            "".join(token + self.choice([",", ", ", "|"]) for token in tokens[1:])
            + tokens[0]
        )

    def cells(self) -> dict:
        values = self.study() | {"start_date": self.choice(DATE_STRINGS)}
        fields = [
            *[self.maybe(values[name], 0.02) for name in DESCRIPTIVE_COLUMNS],
            self.condition_list(),
        ]
        return dict(zip(EXPORT_COLUMNS, fields, strict=True))

    def export(self) -> list[dict]:
        rows = [self.cells() for _ in range(150)]
        for row in rows[:40]:
            column = self.choice(EXPORT_COLUMNS)
            rows += [
                row,
                row
                | {column: self.cells()[column], "conditions": self.condition_list()},
            ]
        rows += [
            rows[0] | {"brief_title": "a|b", "full_title": "c"},
            rows[0] | {"brief_title": "a", "full_title": "b|c"},
        ]
        return [
            row | {"src_row": src_row}
            for row, src_row in zip(rows, self.sample(range(-5, 2000), len(rows)))
        ]

    def record(self) -> dict:
        values = self.study() | {
            "brief_title": self.choice(TITLES[:8]),
            "completion_date": self.choice(DATES),
        }
        contacts = {
            f"contact_{field}": self.choice(CONTACTS)
            for field in ("name", "email", "phone")
        }
        metadata = {
            "registry_id": self.choice(REGISTRY_IDS),
            "updated_at": self.moment(),
        }
        return {
            name: self.maybe(value)
            for name, value in (values | contacts | metadata).items()
        }

    def moment(self) -> datetime:
        return BASE_TIMESTAMP + timedelta(minutes=30 * self.randrange(-2, 4))

    def changes(self, study_keys: list[str]) -> list[dict]:
        rows = []
        for change_id in self.sample(range(1000), 130):
            jitter = timedelta(microseconds=self.choice([0, 0, 1, -1, 500_000]))
            received_at = (
                BASE_TIMESTAMP
                + timedelta(minutes=20 * self.randrange(-150, 150))
                + jitter
            )
            latency = timedelta(
                seconds=self.choice(
                    [0, 5, -0.5, -7200, 3600, 3600.5, 3601, 40_000, 300_000]
                )
            )
            values = {
                name: self.maybe(value, 0.02) for name, value in self.study().items()
            }
            change = {
                "change_id": change_id,
                "study_key": self.choice([study_keys[0]] * 10 + study_keys),
                "change_type": self.choice(
                    ["UPDATE"] * 6 + ["INSERT", "INSERT", "DELETE", "DELETE", "delete"]
                ),
                "changed_at": self.choice(
                    [received_at - latency] * 3 + [self.moment()]
                ),
                "received_at": received_at,
                "changed_by": self.choice(["ann", "Ann", "bo", "", None]),
                "conditions": self.condition_list(),
            }
            rows += [values | change] * self.choice([1, 1, 1, 2, 3])
        return self.sample(rows, len(rows))

    def request(
        self, request_id: int, study_keys: list[str], condition_ids: list[int]
    ) -> dict:
        study_key = self.choice(study_keys[65:])
        condition_id = self.choice([*condition_ids[:6], 999])
        targets = {
            "study_key": self.maybe(study_key, 0.4),
            "condition_id": self.maybe(condition_id, 0.6),
        }
        return {"request_id": request_id, "requested_at": BASE_TIMESTAMP} | targets

    def deliveries(
        self, id_column: str, time_column: str, bodies: list[str | None]
    ) -> list[dict]:
        return [
            {id_column: index, time_column: self.moment(), "body": body}
            for index, body in enumerate(bodies)
        ]

    def csv_bodies(self) -> list[str]:
        def format_row(fields: list[str | None]) -> str:
            needs_quotes = [
                bool(set(field or "") & set(',"\r\n')) or self.random() < 0.1
                for field in fields
            ]
            quoted = ['"' + (field or "").replace('"', '""') + '"' for field in fields]
            return ",".join(
                q if should_quote else field or ""
                for field, q, should_quote in zip(fields, quoted, needs_quotes)
            )

        def generate_body() -> str:
            columns = self.sample(EXPORT_COLUMNS, self.choice([12, 12, 11, 6]))
            format_header = self.choice(
                [str.upper, lambda name: f" {name.replace('_', ' ').title()}\xa0"]
            )
            extra_columns = self.choice(
                [
                    [],
                    [],
                    [],
                    [""],
                    ["Dose, mg"],
                    ["Phase"],
                    ["", " "],
                    ["\u0130\U0001d6fc"],
                ]
            )
            lines = [format_row([*map(format_header, columns), *extra_columns])]
            for _ in range(self.randrange(7)):
                cells = self.cells()
                fields = [cells[name] for name in columns] + [
                    self.choice(["1", "+2", "NA", "-0.5"]) for _ in extra_columns
                ]
                lines += [
                    format_row(
                        self.choice([fields, fields, fields, fields[:3], [*fields, ""]])
                    ),
                    *[""] * self.randrange(2),
                ]
            newline = self.choice(["\n", "\r\n"])
            return self.choice(
                ["", "\ufeff", newline, "\ufeff" + newline]
            ) + newline.join(lines)

        type_inference_body = (
            f"Big,Huge,Half,Unused,Cut\n{'9' * 18},{'9' * 19},1.,NA\n-1,1,2,\n"
        )
        return [
            *[generate_body() for _ in range(30)],
            "",
            "\ufeff",
            "\r\n\n",
            " ",
            '""\n""\n',
            'Brief Title\n""\n \n,\n',
            type_inference_body,
        ]

    def xml_bodies(self) -> list[str]:
        def generate_element(name: str, text: str | None) -> str:
            text = (text or "").replace("\x1f", "")
            content = self.choice(
                [
                    escape(text),
                    escape(text),
                    f"<![CDATA[{text}<B>]]>",
                    f" <!-- <B> -->{escape(text)}",
                ]
            )
            variants = ["", f"<{name}/>", f"<{name.title()}>other</{name.title()}>"]
            return self.choice(
                [
                    f'<{name} lang="en">{content}</{name}>',
                    *[f"<{name}>{content}</{name}>"] * 9,
                    *variants,
                ]
            )

        def generate_trial() -> str:
            cells = self.cells()
            registry_id = self.choice(REGISTRY_IDS)
            conditions = "".join(
                generate_element("condition", token)
                for token in self.choices(CONDITION_TOKENS, k=self.randrange(4))
            )
            children = [
                generate_element(name, cells[name]) for name in EXPORT_COLUMNS[:-1]
            ]
            children += [
                f"<conditions>{conditions}</conditions>",
                "<remark><brief_title>no</brief_title></remark>",
            ]
            attribute = (
                ""
                if registry_id is None
                else f" {self.choice(['id'] * 9 + ['ID'])}={quoteattr(registry_id)}"
            )
            return f'<trial Note="A B"{attribute}>{"".join(self.sample(children, len(children)))}</trial>'

        def generate_body() -> str:
            prolog = self.choice(
                [
                    "",
                    '<?xml version="1.0" encoding="UTF-8"?>\n',
                    "<!-- <trials> -->",
                    "<!DOCTYPE trials>",
                ]
            )
            return f"{prolog}<trials>{''.join(generate_trial() for _ in range(self.randrange(5)))}</trials>\n<!-- end -->"

        malformed = [
            "",
            generate_body()[:-30],
            generate_body() + "stray",
            generate_body() + "<trials/>",
            generate_body() + "<more/>",
            "<trials>&nbsp;</trials>",
        ]
        structural_variants = [
            f"<studies>{generate_trial()}</studies>",
            f"<trials><group>{generate_trial()}</group><Trial/><trial/></trials>",
            "<trials/>",
        ]
        return [*[generate_body() for _ in range(18)], *malformed, *structural_variants]

    def json_bodies(self) -> list[str | None]:
        def perturb_object(members: dict) -> dict | None:
            sampled = {
                name: self.maybe(value, 0.05)
                for name, value in members.items()
                if self.random() > 0.05
            }
            return self.maybe(sampled | {"Status": "unknown member"}, 0.02)

        def generate_array(element_factory) -> list:
            return [self.maybe(element_factory()) for _ in range(self.randrange(4))]

        def generate_entry() -> dict | None:
            study = self.study()
            titles = {
                "briefTitle": study["brief_title"],
                "fullTitle": study["full_title"],
            }
            sponsor = {
                "organization": perturb_object(
                    {"fullName": study["org_name"], "class": study["org_class"]}
                )
            }
            dates = {
                "startDate": self.choice(DATE_STRINGS),
                "completionDate": self.choice(DATE_STRINGS),
            }
            design = {
                "studyType": study["study_type"],
                "enrollment": study["enrollment"],
            }
            members = {
                "identification": perturb_object(
                    {"registryId": self.choice(REGISTRY_IDS)} | titles | sponsor
                ),
                "status": perturb_object(
                    {"overallStatus": study["overall_status"]} | dates
                ),
                "design": perturb_object(
                    design | {"phases": generate_array(lambda: self.choice(PHASES))}
                ),
                "conditions": generate_array(lambda: self.choice(CONDITION_TOKENS)),
                "interventions": generate_array(
                    lambda: perturb_object(
                        {"type": "DRUG", "name": self.choice(CONDITION_TOKENS[:13])}
                    )
                ),
                "locations": generate_array(
                    lambda: perturb_object(
                        {
                            "facility": "Site",
                            "country": self.choice(CONDITION_TOKENS[:13]),
                        }
                    )
                ),
            }
            return perturb_object(members)

        def generate_body() -> str:
            page = {
                "studies": [generate_entry() for _ in range(self.randrange(9))],
                "nextPageToken": "next",
            }
            return json.dumps(
                page, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
            )

        malformed = [
            None,
            "",
            generate_body()[:-1],
            generate_body()[:-20],
            generate_body() + " stray",
            generate_body() * 2,
            "{'studies': [{}]}",
        ]
        return [
            *[generate_body() for _ in range(24)],
            *malformed,
            "null",
            f"[{generate_body()}]",
            '{"error": {"code": 429}}',
            '{"studies": 1}',
        ]


def _study_key(cells: dict) -> str:
    parts = [
        cells[name]
        for name in (
            "brief_title",
            "full_title",
            "organization_full_name",
            "start_date",
        )
    ]
    return hashlib.md5("|".join(part or "nan" for part in parts).encode()).hexdigest()[
        :16
    ]

"""Generate a small test snapshot with a high rate of edge cases.

Values are sampled from short lists so that nulls, duplicates, dangling foreign keys, name collisions and period
boundary timestamps occur in combination. All names, addresses, numbers and malformed strings are synthetic.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests.support import parse_ts, details, header

HUGE_ID = 2**62 + 1

_BOUNDARY_DATES = (
    "2020-05-31",
    "2022-01-15",
    "2022-08-24",
    "2022-08-25",
    "2023-01-01",
    "2023-08-01",
    "2024-01-01",
    "2024-03-25",
    "2024-04-10",
    "2024-07-01",
    "2024-09-01",
    "2024-10-17 12:00",
    "2024-11-15 12:00",
    "2024-12-01",
    "2024-12-15 12:00",
    "2024-12-30",
    "2025-01-01",
    "2025-01-01 12:00",
    "2025-01-14 12:00",
    "2025-01-15 12:00",
    "2099-12-31",
)
# Each boundary +/- 1 microsecond, plus one nonexistent and one ambiguous local time from US DST transitions.
_BOUNDARY_TIMES = [
    parse_ts(boundary) + timedelta(microseconds=offset)
    for boundary in _BOUNDARY_DATES
    for offset in (-1, 0, 1)
]
_BOUNDARY_TIMES += [parse_ts("2024-03-10 02:30:00.250"), parse_ts("2024-11-03 01:30")]
_RECENT_TIMES = [
    time
    for time in _BOUNDARY_TIMES
    if parse_ts("2024-11-30") < time < parse_ts("2025-02-01")
]

_TEXTS = (
    "Plain",
    "plain",
    "Plain ",
    " Plain",
    "",
    " ",
    "Comma, 'single' and \"double\"",
    "Two\nlines",
    "Carriage\rreturn",
    "Both\r\nends",
    "#hash",
    "back\\slash\\",
    "Ærø é \U0001f4da",
    "\U0001f4da" * 300,
    "null",
)
_BARCODES = (
    "30000000000001",
    "30000000000001 ",
    " 3000000000001",
    "3000000000001",
    "030000000000001",
    "abcDEF",
    "ABCdef ",
    "",
    "   ",
    "9" * 25,
    "ÉÉÉÉÉÉÉÉÉÉÉÉÉÉ",
)
_EMAILS = (
    "a@example.org",
    "A@Example.org ",
    " a@example.org",
    "ÅSA@example.org",
    "åsa@example.org",
    "",
    " ",
)
_PHONES = (
    "555-0100",
    "5550100",
    "555-0100 ",
    "555-0101",
    "555-0102 X1",
    "555-0102 x1",
    "",
)
_CALL_NUMBERS = (
    "JNF 599",
    "jnf\n1",
    " JNF",
    "E 14x",
    "e 13\nx",
    "E 17x",
    "E 1٤",
    "J 09",
    "j b Ada",
    "J B",
    "DVD (2)",
    "",
)
_ISBNS = (
    *(f"97900000000{number:02d}" for number in range(40)),
    "0000000000",
    "",
    "080442957X",
    "0-8044-2957-x (pbk.)",
    "979-0-00000-000-1",
    "12345",
    None,
)
_SUBFIELDS = {
    6: [(None, "m")],
    7: [
        (None, "ta"),
        (None, "TBx"),
        (None, "tz"),
        (None, "T"),
        (None, " tz"),
        ("a", "t\n"),
        (None, None),
    ],
    20: [("a", ""), ("A ", "979"), ("a", None), ("z", "979")],
    40: [("d", "xxZZAUTHx\nyy"), ("a", "ZzAuthX"), ("d", "Other"), ("D", "ZzAuthX")],
    655: [
        ("a", "Harbour tales"),
        ("A ", "HARBOUR TALES"),
        ("a", "Harbour tales "),
        ("v", "Harbour tales"),
    ],
    852: [
        ("a", "36"),
        ("A", "36"),
        ("a", "36 "),
        ("p", None),
        (" a", "36"),
        (None, None),
    ],
}

_ORGANIZATIONS = (1, 2, 3, 5, 8, 15, 20, 21, 23, 24)
_GLOBAL_CODES = {
    "material_type": (1, 3, 5, 6, 9, 11),
    "patron_code": (1, 2, 8, 53),
    "loan_period_code": (1, 2, 3, 7),
    "fine_code": (1, 5),
    "delivery_option": (1, 2),
    "system_block": (1, 2),
    "fund_type": (1, 2),
    "staff_user": (44, 45, 46),
    "report_user": (1, 2, 3, 4),
    "workstation": (1, 2),
    "collection": (3, 6, 9, 17),
    "format": (1, 49),
    "item_status": (1, 2, 5, 6, 7, 16),
    "transaction_type": (2003, 3007, 6001, 6005, 6006, 6009, 6033, 6035, 7200, 7201),
    "transaction_subtype": (4, 6, 7, 38, 145),
}
_BRANCH_CODES = {
    "shelf_location": (2, 8, 13, 151),
    "statistical_code": (10, 11),
    "patron_stat_class": (1,),
    "item_block": (1,),
    "branch_collection": (3, 9, 99),
}
_HOLD_ATTRIBUTES = (6, 36, 38, 125, 130, 233)
_ILL_ATTRIBUTES = (6, 7, 13, 49, 149, 177)
_ATTRIBUTES = {
    6001: (4, 6, 7, 38, 60, 123, 125, 145, 296),
    6002: (38,),
    2003: (6, 315),
    3007: (38,),
    3008: (38,),
    7200: (),
    7201: (),
    **dict.fromkeys((6005, 6006, 6008, 6009, 6010, 6058), _HOLD_ATTRIBUTES),
    **dict.fromkeys((6033, 6035, 6036), _ILL_ATTRIBUTES),
}

_BIBS = [*range(1, 400), HUGE_ID]
_ITEMS = [*range(1, 900), HUGE_ID]
_PATRONS = [*range(1, 150), HUGE_ID]
_REQUESTS = range(1, 400)
_TRANSACTIONS = [-5, 0, *range(2, 1500), HUGE_ID]


def generate_edge_case_tables(seed=1):
    """Return a mapping from each table name to its rows, as a list of dicts."""
    tables = _generate_random_tables(seed)
    for extra_tables in (
        _generate_hold_shipment_events(seed),
        _build_stock_transfer_case(),
    ):
        for table, rows in extra_tables.items():
            tables[table] += rows
    return tables


def _generate_hold_shipment_events(seed):
    """Generate hold shipment events, whose transaction type is missing from the code tables."""
    generator = _RandomDataGenerator(seed)
    headers = [
        generator.header(transaction_id) | {"transaction_type_id": 6012}
        for transaction_id in range(4000, 4080)
    ]
    detail_keys = [
        (header_row["transaction_id"], subtype)
        for header_row in headers
        for subtype in (130, 233)
    ]
    sampled_keys = [
        key for key in detail_keys for _ in range(generator.choice((0, 1, 1, 1, 2)))
    ]
    rows = [
        row
        for transaction_id, subtype in sampled_keys
        for row in details(transaction_id, (subtype, generator.attribute(subtype)))
    ]
    return {"transaction_headers": headers, "transaction_details": rows}


def _build_stock_transfer_case():
    """Build a case too rare to sample: two branches tie on checkouts of one copy while two other copies have none."""
    base_item = {
        "bib_id": 5000,
        "assigned_branch_id": 3,
        "record_status_id": 1,
        "item_status_id": 1,
        "ill_flag": False,
    }
    branch_by_transaction = {
        5001: 8,
        5002: 8,
        5003: 5,
        5004: 5,
        5005: 3,
        5006: 3,
        5007: 3,
    }
    return {
        "bibs": [{"bib_id": 5000}],
        "item_records": [
            base_item | {"item_id": item_id, "creation_date": parse_ts("2023-05-01")}
            for item_id in (5000, 5001, 5002)
        ],
        "transaction_headers": [
            header(transaction_id, 6001, organization_id=branch_id)
            for transaction_id, branch_id in branch_by_transaction.items()
        ],
        "transaction_details": [
            row
            for transaction_id in branch_by_transaction
            for row in details(transaction_id, (38, 5000))
        ],
    }


def _generate_random_tables(seed):
    generator = _RandomDataGenerator(seed)
    headers = [generator.header(transaction_id) for transaction_id in _TRANSACTIONS]
    items = [generator.item(item_id) for item_id in _ITEMS]
    return {
        "transaction_headers": headers,
        "transaction_details": generator.details(headers),
        "transaction_strings": [
            {"transaction_string_id": n, "transaction_string": generator.text()}
            for n in range(1, 9)
        ],
        "bibs": [generator.bib(bib_id) for bib_id in _BIBS],
        "bib_tags": [generator.tag(tag_id) for tag_id in range(1200)],
        "item_records": items,
        "patrons": [generator.patron(patron_id) for patron_id in _PATRONS],
        "notices": [
            notice
            for _ in range(400)
            for notice in [generator.notice(items)] * generator.choice((1, 1, 2))
        ],
        "requests": [generator.request(request_id) for request_id in _REQUESTS],
        "key_lists": generator.key_lists(),
        "organizations": [
            generator.organization(organization_id)
            for organization_id in _ORGANIZATIONS
        ],
        "code_tables": generator.code_tables(),
    }


class _RandomDataGenerator(random.Random):
    def maybe(self, choices):
        return None if self.random() < 0.06 else self.choice(choices)

    def pointer(self, ids):
        return 9999 if self.random() < 0.04 else self.maybe(ids)

    def some(self, make_element, max_length=3):
        return self.maybe(
            [[make_element() for _ in range(self.randint(0, max_length))]]
        )

    def text(self):
        return self.maybe(_TEXTS)

    def time(self):
        return self.maybe(self.choice((_BOUNDARY_TIMES, _RECENT_TIMES)))

    def flag(self):
        return self.maybe((False, False, True))

    def status(self):
        return self.maybe((1, 1, 1, 2))

    def branch(self):
        return self.pointer(_ORGANIZATIONS)

    def code(self, code_table):
        return self.pointer((_GLOBAL_CODES | _BRANCH_CODES)[code_table])

    def each(self, make_value, *columns):
        return {column: make_value() for column in columns}

    def codes(self, *code_tables):
        return {f"{code_table}_id": self.code(code_table) for code_table in code_tables}

    def header(self, transaction_id):
        event_time = self.time()
        delay = timedelta(hours=self.choice((0, 24)), microseconds=self.choice((0, 1)))
        return {
            "transaction_id": transaction_id,
            "transaction_type_id": self.pointer(
                (6001,) * 8 + (7200, 7201, *_ATTRIBUTES)
            ),
            "organization_id": self.branch(),
            "user_id": self.code("staff_user"),
            "workstation_id": self.code("workstation"),
            "tran_client_date": event_time,
            "transaction_date": (
                event_time + delay
                if event_time and self.random() < 0.7
                else self.time()
            ),
        }

    def attribute(self, subtype):
        code_table_by_subtype = {
            4: "material_type",
            7: "patron_code",
            60: "statistical_code",
            296: "shelf_location",
        }
        if subtype in code_table_by_subtype:
            return self.code(code_table_by_subtype[subtype])
        ids_by_subtype = {
            6: _PATRONS[40:],
            36: _BIBS,
            38: _ITEMS,
            49: range(1, 9),
            177: _REQUESTS[:60],
            233: range(90),
        }
        return self.pointer(
            {**ids_by_subtype, 145: (12, 53, 55), 315: (0, 1)}.get(
                subtype, _ORGANIZATIONS
            )
        )

    def details(self, headers):
        transaction_subtypes = [
            (
                header_row["transaction_id"],
                _ATTRIBUTES.get(header_row["transaction_type_id"], (6,)),
            )
            for header_row in headers
        ]
        rows = [
            {
                "transaction_id": transaction_id,
                "transaction_subtype_id": subtype,
                "num_value": self.attribute(subtype),
            }
            for transaction_id, subtypes in [
                *transaction_subtypes,
                (None, (6, 38)),
                (1, (38,) * 50),
                (2, (None, 999)),
            ]
            for subtype in subtypes
            for _ in range(self.choices((0, 1, 2, 3, 5), (4, 88, 5, 2, 1))[0])
        ]
        rows += self.sample(rows, len(rows) // 25)
        self.shuffle(rows)
        return [
            row | {"date_value": self.time() if self.random() < 0.1 else None}
            for row in rows
        ]

    def bib(self, bib_id):
        return {
            "bib_id": bib_id,
            "record_status_id": self.status(),
            "marc_bib_type": self.maybe(("m", "M ", " m", "a")),
            "marc_bib_encoding_level": self.maybe(("z", "Z ", " z", "")),
            "imported_file_name": self.maybe(
                ("load_07.mrc", "LOAD_07.MRC ", " load_07.mrc", "loadX07.mrc")
            ),
            "isbns": (
                self.some(lambda: self.choice(_ISBNS)) if self.random() < 0.15 else []
            ),
            **self.codes("format"),
            **self.each(lambda: self.code("staff_user"), "creator_id", "modifier_id"),
            **self.each(self.text, "browse_title", "browse_author", "browse_call_no"),
            **self.each(self.flag, "ill_flag", "modified_by_authority_job"),
            **self.each(
                self.time, "creation_date", "modification_date", "imported_date"
            ),
        } | ({"isbns": [None, None, "", "", *_ISBNS[-6:]]} if bib_id == 7 else {})

    def tag(self, tag_id):
        tag_number = self.maybe((100, 245, 260, 264, 300, 650, 7, 655, *_SUBFIELDS))
        subfields = _SUBFIELDS.get(tag_number, [("a", text) for text in _TEXTS])
        return {
            "tag_id": tag_id,
            "bib_id": self.choice([*_BIBS, 9999]),
            "tag_number": tag_number,
            "subfields": self.some(
                lambda: dict(zip(("subfield", "data"), self.choice(subfields)))
            ),
        }

    def item_codes(self):
        return self.codes(
            "collection",
            "material_type",
            "shelf_location",
            "statistical_code",
            "loan_period_code",
            "fine_code",
        )

    def call_number_pieces(self):
        columns = (
            "call_number_prefix",
            "classification_number",
            "cutter_number",
            "call_number_suffix",
        )
        return self.each(self.text, *columns)

    def item(self, item_id):
        prices = (
            "0",
            "-1",
            "-0.004",
            "0.005",
            "12.5",
            "1234.125",
            "999999999999999.9999",
        )
        block_messages = (
            "NETWORK COPY: kept off site  ",
            " Network copy: kept off site",
            "Two\nDISCS",
            "Torn",
        )
        return {
            "item_id": item_id,
            "bib_id": 1 if self.random() < 0.1 else self.pointer(_BIBS),
            "record_status_id": self.status(),
            "barcode": self.maybe((*_BARCODES, *[f"{item_id:014d}"] * 20)),
            "free_text_block": self.maybe(block_messages),
            "call_number": self.maybe((*_CALL_NUMBERS, "x" * 300)),
            "volume_number": self.text(),
            "name_of_piece": self.maybe(("Embargo", "EMBARGO", "Embargo ", "Box")),
            "price": self.maybe([Decimal(price) for price in prices]),
            "loan_patron_id": (
                self.pointer(_PATRONS[20:]) if self.random() < 0.5 else None
            ),
            "system_block_ids": self.some(lambda: self.code("system_block")),
            "record_set_ids": self.some(lambda: self.pointer((1, 2, 3))),
            **self.codes("item_status"),
            **self.item_codes(),
            **self.call_number_pieces(),
            **self.each(lambda: self.maybe((0, 2)), "renewal_limit", "loan_renewals"),
            **self.each(self.branch, "assigned_branch_id", "owning_branch_id"),
            **self.each(self.branch, "loaning_org_id", "in_transit_sent_branch_id"),
            **self.each(self.flag, "ill_flag", "holdable", "loanable_outside_system"),
            **self.each(
                self.flag,
                "holdable_by_pickup",
                "holdable_by_branch",
                "holdable_by_library",
            ),
            **self.each(
                self.time,
                "item_status_date",
                "last_circ_transaction_date",
                "creation_date",
                "loan_due_date",
            ),
        }

    def patron(self, patron_id):
        def make_password_reset():
            return {
                **self.each(self.text, "reset_request_guid", "entered_login"),
                "expiration_date": self.time(),
            }

        return {
            "patron_id": patron_id,
            "organization_id": self.branch(),
            "record_status_id": self.status(),
            "lifetime_circ_count": self.maybe((0, 5, 5, 2**31 - 1)),
            "barcode": self.maybe(_BARCODES),
            "email_address": self.maybe(_EMAILS),
            "account_branch_ids": self.some(self.branch, 6),
            "password_resets": self.some(make_password_reset),
            "record_set_ids": self.some(lambda: self.pointer((1, 900)), 2),
            **self.codes("patron_code", "delivery_option"),
            **self.each(self.text, "patron_full_name", "patron_first_last_name"),
            **self.each(
                lambda: self.maybe(_PHONES),
                "phone_voice1",
                "phone_voice2",
                "phone_voice3",
            ),
            **self.each(
                lambda: self.maybe(_BOUNDARY_TIMES),
                "registration_date",
                "expiration_date",
            ),
            **self.each(self.time, "update_date", "addr_check_date"),
        }

    def notice(self, items):
        item = self.choice(items[:120])
        return {
            "patron_id": self.pointer([item["loan_patron_id"]]),
            "item_id": self.pointer([item["item_id"]]),
            "notification_type_id": self.maybe((1, 12, 13, 2)),
            "reporting_org_id": self.branch(),
            "creation_date": self.maybe(_RECENT_TIMES[-9:]),
            **self.codes("delivery_option"),
        }

    def request(self, request_id):
        return {
            "request_id": request_id,
            "request_kind": self.choice(("hold", "ill")),
            "status_id": self.maybe((10, 17)),
            "item_id": self.pointer(_ITEMS[:80]),
            "is_network": self.maybe((True, True, False)),
            "is_local": self.flag(),
            "hold_till_date": self.time(),
            **self.codes("format"),
            **self.each(
                self.text, "staff_notes", "patron_agency_code", "patron_home_library"
            ),
        }

    def key_lists(self):
        id_strings = (
            "2",
            "2",
            " 3 ",
            "0004",
            "0" * 30 + "5",
            "+6",
            "-5",
            "7.0",
            "8e0",
            "\t9",
            "10\n",
            "1 1",
            "١٢",
            "",
            None,
            "0",
            "1",
            str(HUGE_ID),
            str(2**64 + 13),
        )
        keys_by_kind = {
            **dict.fromkeys(("bib_id", "item_id", "transaction_id"), id_strings),
            **dict.fromkeys(
                ("item_barcode", "patron_barcode"),
                ("30000000000001", "abcdef", "é" * 14, "", " ", None),
            ),
            "email": ("a@example.org  ", "A@EXAMPLE.ORG", "Åsa@example.org", "", None),
            "phone": ("555-0100", "555-0102 x1", " "),
            "other": ("2",),
        }
        return [
            {"key_kind": kind, "key_text": text}
            for kind, texts in keys_by_kind.items()
            for text in texts
        ]

    def organization(self, organization_id):
        def make_small_int():
            return self.maybe((0, 1, 2))

        def make_hold_route():
            return {
                "responder_branch_id": self.branch(),
                **self.each(
                    make_small_int,
                    "route_sequence",
                    "max_days",
                    "primary_secondary_flag",
                ),
            }

        def make_loan_limit():
            return self.codes("patron_code", "material_type") | self.each(
                make_small_int, "max_items", "max_request_items"
            )

        def make_fund():
            ids = self.each(
                lambda: self.pointer(range(16)), "fund_id", "parent_fund_id"
            )
            return (
                ids
                | self.codes("fund_type")
                | self.each(self.text, "name", "alternative_name")
            )

        def make_item_template():
            return {
                "assigned_branch_id": self.branch(),
                **self.item_codes(),
                **self.call_number_pieces(),
                **self.each(make_small_int, "item_template_id", "renewal_limit"),
                **self.each(self.text, "name", "name_of_piece", "copy_number"),
                **self.each(
                    self.flag,
                    "loanable_outside_system",
                    "holdable",
                    "holdable_by_branch",
                ),
            }

        def make_record_set():
            return {
                "record_set_id": make_small_int(),
                "object_type_id": self.maybe((3, 27)),
                "name": self.text(),
            }

        return {
            "organization_id": organization_id,
            "organization_code_id": min(organization_id, 3),
            "hold_routes": self.some(make_hold_route),
            "loan_limits": self.some(make_loan_limit, 30),
            "funds": self.some(make_fund, 5),
            "item_templates": self.some(make_item_template),
            "record_sets": self.some(make_record_set, 2),
            **self.each(self.text, "name", "display_name", "abbreviation"),
        } | ({"name": "Twin"} if organization_id in (5, 8) else {})

    def code_tables(self):
        keys = [
            (table, None, code)
            for table, codes in _GLOBAL_CODES.items()
            for code in codes
        ]
        keys += [
            (table, scope, code)
            for table, codes in _BRANCH_CODES.items()
            for scope in (*_ORGANIZATIONS, 9999, None)
            for code in codes
            if self.random() < 0.9
        ]
        keys += [
            ("transaction_rule", scope, code)
            for scope in (6001, 2003, 4242, None)
            for code in (6, 145, 777)
        ]
        keys += [
            ("subtype_code", 145, 53),
            ("subtype_code", 145, 55),
            ("subtype_code", None, 1),
        ]
        keys += [
            ("report_subscription", 1, 1),
            ("report_subscription", 1, 2),
            ("report_subscription", 4, 3),
        ]
        # Lookups against a global code table must never match these scoped entries.
        keys += [(table, 3, 9999) for table in _GLOBAL_CODES]
        report_users = {
            1: "Front DESK",
            2: "desk\n2",
            3: None,
            4: "Office",
            9999: "desk",
        }
        return [
            {"code_table": table, "scope_id": scope, "code_id": code}
            | self.each(self.text, "description", "short_name", "note")
            | ({"description": report_users[code]} if table == "report_user" else {})
            for table, scope, code in keys
        ]

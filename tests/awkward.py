"""Small edge-case tables that satisfy the input data contracts but guarantee nothing else.

All data is synthetic, including the corrupted text and malformed CSV lines. Value domains are small,
so ties, duplicate keys and boundary values are common.
"""

import random
from collections.abc import Mapping, Sequence

from quayside import policy
from quayside.sources import schemas
from tests.support import at

NAN = float("nan")

DATES = [
    *("2025-03-07", "2025-3-7", "2025-03-08", "2026-02-07", "2026-05-08", "2026-07-07"),
    *(
        "2026-08-05",
        "2026-08-06",
        "2026-11-04",
        "2026-11-05",
        "2024-02-29",
        "9999-12-31",
    ),
    *(
        "2025-02-30",
        "07/03/2025",
        "2025-03-07\n",
        " 2025-03-07",
        "2025-03",
        "0000-01-01",
        "",
    ),
]
NAMES = [
    *(
        "Ash & Co",
        " ash & co ",
        "ÅSH",
        "åsh",
        'Birch "B", Ltd',
        "Elm\\",
        "two\nlines",
        "cr\r\nlf",
    ),
    *("lone\rreturn", "\U0001f6a2 Lines", "\uff5a", "N/A", " ", "", "#1", "x" * 2000),
]
PRODUCTS = ["Resin", "resin", "Wax, hard", "Ölsäure", "Glue ", ""]
MATERIALS = [f"M-{number}" for number in range(12)]
CODES = ["0771.10", "771.1", "7710.10", " ", ""]
COUNTRIES = ["Veldorra", "Norland", "Isle, Union of", ""]
CONTRACTS = ["C0"] * 5 + [f"C{number}" for number in range(1, 12)]
BUYERS = ["B0"] * 8 + [f"B{number}" for number in range(1, 20)] + [""]
RATES = [0.0, 2.5, 4.0, 10.0, 12.5, NAN]
AMOUNTS = [0.0, -0.0, -250.5, 0.01, 100.1, 1015.0, 100_000.0, 2_345_678.91, NAN]
SHIPMENT_IDS = [f"SH{number:03}" for number in range(150)] + ["XX007"]
FLAGS = ["Y", "Y", "N", "N", "N", "N/A", "y", "N ", ""]

TRADING = {
    "sales_order": [f"O{number}" for number in range(120)] + [""],
    "contract_date": DATES + ["1500-01-01"],
    "profit_center": ["North", "South"],
    "counterparty_id": BUYERS,
    "counterparty_name": NAMES + [None] * 40,
    "broker": ["Alder", "Beech", "Cedar"],
    "material_code": MATERIALS + ["M-0"] * 4 + ["M-99", ""],
    "product": PRODUCTS + ["Unlisted"],
    "quantity_mt": [1000.0, 1000.0, 100.0, 0.0, -10.0, 33.3, NAN],
    "price_usd_per_mt": [
        100.0,
        100.0,
        100.0,
        60.0,
        59.99,
        140.0,
        140.01,
        1.015,
        0.0,
        NAN,
    ],
    "invoice_amount_usd": AMOUNTS,
    "payment_terms_id": ["LC sight", "90 days LC", "lc", "TT"],
    "incoterms": ["CIF", "FOB", "FOB ", "DAP"],
    "load_port": ["East Quay", "West Quay"],
    "country_of_origin": ["Veldorra", "Veldorra", "Norland"],
    "discharge_port": [f"Port {letter}" for letter in "AAAABCDEFGHIJKL"],
    "discharge_port_country": COUNTRIES,
    "mode_of_transport": ["Sea", "Sea", "Land", "sea"],
    "vessel": ["Tern", "-", ""],
    "shipment_month": [
        "2024-11",
        "2025-01",
        "2025-11",
        "2026-01",
        "2026-06",
        "2025-13",
        "2025-1",
        "",
    ],
    "bl_date": DATES + ["1500-01-01"],
    "bl_quantity_mt": [1015.0, 984.9, 1000.0, 101.505, 10.0, NAN],
    "lc_number": ["L1", "L2", "l1", "L3", "", " ", "\t", "\u00a0\u3000", "\u200b"],
    "lc_issue_date": DATES,
    "status": ["Open", "Open", "Fulfilled", "Cancelled", "open"],
}
LOGISTICS = {
    "contract_ref": CONTRACTS,
    "sales_order": TRADING["sales_order"],
    "delivery_mode": ["Sea", "Land"],
    "stage_gate": [
        "SG1",
        "SG3",
        "SG6",
        "SG6",
        "SG9",
        "SG10",
        "SG10",
        "SG01",
        "SG11",
        "HOLD",
        "",
    ],
    "lct_status": ["Complete", "In Progress"],
    "sap_status": ["Open", "Delivered", "Cancelled"],
    **dict.fromkeys((*policy.DOCUMENT_FLAGS, "commercial_invoice_flag"), FLAGS),
    "ocr_confidence_pct": [72.5, 99.0, NAN],
}
FREIGHT_COST = {
    "contract_ref": CONTRACTS,
    "freight_cost_usd_per_mt": [50.0, 50.0, 50.01, 72.35, 600.0, 0.0, -5.0, NAN],
    "port_cost_usd_per_mt": [5.0, 3.15],
    "documentation_cost_usd": [200.0, 120.5],
    "forwarding_agent": ["Fir", "Gum"],
    "discharge_country": COUNTRIES,
    "fta_scheme": ["Pact", "Pact", "None", "none", ""],
    "standard_duty_rate_pct": RATES,
    "preferential_duty_rate_pct": RATES,
}
POSITION = {
    "product": PRODUCTS,
    "counterparty_id": BUYERS,
    **dict.fromkeys(
        ("open_position_usd", "mark_to_market_usd", "var_usd", "limit_usd"), AMOUNTS
    ),
    "limit_utilisation_pct": [10.0, 79.9, 80.0, 80.0, 140.0, NAN],
    "as_of_date": DATES,
}
CLASSIFICATION = {
    "product": PRODUCTS,
    "product_group": ["Binders – Fine", "Fluids"],
    "commodity_code_hs": CODES,
    "hs_valid_from": DATES[:4] * 4 + DATES,
    "hs_valid_to": DATES,
    "reclassification_date": DATES,
    "created_by": NAMES,
}
CSV_TEXTS = [
    *(
        "Veldorra",
        "Norland",
        "0771.10",
        "771.1",
        '"Isle, Union of"',
        '"say ""hi"""',
        'in"side',
    ),
    *("", '""', "N/A", '"None"', "nan", " NA", " ", "Ö", "back\\slash"),
]
CSV_NUMBERS = ["4", "2.5", "10.0", "-0", "+.5", "7.", "1E2", '"12.5"', ""] * 5 + [
    *(
        "N/A",
        "NaN",
        "12 t",
        '"1.204,50"',
        " 4",
        "Infinity",
        "1d",
        "0x10",
        ".",
        "\u0664",
    ),
]


def _random_row(
    rng: random.Random, domains: Mapping[str, Sequence], **overrides: object
) -> dict:
    row = {
        name: None if rng.random() < 0.08 else rng.choice(values)
        for name, values in domains.items()
    }
    return row | overrides


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 4
    return rng.sample(all_rows, len(all_rows))


def _generate_updates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add update IDs and timestamps, with ties, exact 72 and 168 hour gaps, late arrivals and redeliveries."""
    updates = []
    for update_id, row in enumerate(rows):
        changed_hour = 24 * rng.randrange(24) + rng.choice([0, 0, 0, 0.001, 23.5])
        received_hour = changed_hour + rng.choice([0, 0, 1, 72, 72.001, 200])
        metadata = {
            "update_id": update_id,
            "changed_at": at(changed_hour),
            "received_at": at(received_hour),
        }
        updates.append(row | metadata)
    return _with_duplicates(rng, updates)


def _generate_csv_lines(
    rng: random.Random, extract: str, variant: int
) -> dict[int, str]:
    """Generate the lines of one CSV extract file, keyed by line number."""
    schema = schemas.EXTRACTS[extract]
    columns = [
        schema.names,
        schema.names[::-1],
        [*schema.names[:-1], "remarks", schema.names[0], "remarks"],
    ][variant % 3]
    numeric_columns = {
        field.name for field in schema if field.dataType == schemas.NUMBER
    }
    lines = {1: ",".join(f'"{name}"' if variant == 1 else name for name in columns)}
    for line_no in range(2, 22):
        text = ",".join(
            rng.choice(CSV_NUMBERS if name in numeric_columns else CSV_TEXTS)
            for name in columns
        )
        bad_lines = [
            text[: len(text) // 2],
            text + ",",
            '"' + text,
            '"a"b' + text,
            "",
            lines[line_no - 1],
        ]
        lines[line_no] = rng.choice([text] * 14 + bad_lines)
    if variant == 3:
        del lines[1]
    return {1: lines[1]} if variant == 4 else lines


def _generate_extract_lines(rng: random.Random) -> list[dict]:
    lines = [
        {
            "file_name": f"{extract}_{variant}.csv",
            "extract_name": extract,
            "landed_at": at(variant // 2 * 23),
            "line_no": line_no,
            "line_text": text,
        }
        for extract in schemas.EXTRACTS
        for variant in range(5)
        for line_no, text in _generate_csv_lines(rng, extract, variant).items()
    ]
    lines += [
        line | {"file_name": "memo.csv", "extract_name": "memo"} for line in lines[:3]
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables."""
    rng = random.Random(seed)
    shipment_join_keys = (
        SHIPMENT_IDS
        + ["SH001"] * 30
        + ["", "sh002", " SH003", "4", "7", "SH999", "SH"] * 4
    )
    feed_shipment_ids = SHIPMENT_IDS[:30] + ["SH001"] * 15 + ["NEW1", "NEW2"]
    rate_keys = [
        {"destination_country": country, "hs_code": code}
        for country in COUNTRIES
        for code in CODES
    ]

    def make_shipment(shipment_id: str) -> dict:
        return _random_row(
            rng, TRADING, shipment_id=shipment_id, contract_ref=rng.choice(CONTRACTS)
        )

    def make_amendment() -> dict:
        row = make_shipment(rng.choice(feed_shipment_ids))
        if rng.random() < 0.2:
            return {key: row[key] for key in ("shipment_id", "contract_ref")} | {
                "is_deleted": True
            }
        stable_values = {
            "quantity_mt": 100.0,
            "invoice_amount_usd": rng.choice([None, 0.0, -0.0]),
        }
        return row | rng.choice([stable_values, {}]) | {"is_deleted": False}

    return {
        "trading": _with_duplicates(
            rng, [make_shipment(shipment_id) for shipment_id in SHIPMENT_IDS]
        ),
        "logistics": _with_duplicates(
            rng,
            [
                _random_row(rng, LOGISTICS | {"shipment_id": shipment_join_keys})
                for _ in range(220)
            ],
        ),
        "freight_cost": _with_duplicates(
            rng,
            [
                _random_row(rng, FREIGHT_COST | {"shipment_id": shipment_join_keys})
                for _ in range(200)
            ],
        ),
        "risk_position": _with_duplicates(
            rng,
            [
                _random_row(rng, POSITION, contract_ref=f"C{number}")
                for number in range(0, 40, 2)
            ],
        ),
        "product_master": [
            _random_row(rng, CLASSIFICATION, material_code=code) for code in MATERIALS
        ],
        "product_history": _with_duplicates(
            rng,
            [
                _random_row(rng, CLASSIFICATION, material_code=rng.choice(MATERIALS))
                for _ in range(50)
            ],
        ),
        "mfn_rates": [
            _random_row(rng, {"standard_duty_rate_pct": RATES}, **key)
            for key in rate_keys[1:]
        ],
        "fta_rates": [
            _random_row(
                rng,
                {
                    "fta_scheme": ["Pact", "Accord", ""],
                    "preferential_duty_rate_pct": RATES,
                },
                country_of_origin=rng.choice(TRADING["country_of_origin"]),
                **key,
            )
            for key in rate_keys
        ],
        "trading_updates": _generate_updates(
            rng, [make_amendment() for _ in range(160)]
        ),
        "logistics_updates": _generate_updates(
            rng,
            [
                _random_row(rng, LOGISTICS, shipment_id=rng.choice(feed_shipment_ids))
                for _ in range(200)
            ],
        ),
        "position_updates": _generate_updates(
            rng,
            [
                _random_row(rng, POSITION, contract_ref=rng.choice(CONTRACTS))
                for _ in range(200)
            ],
        ),
        "extract_lines": _generate_extract_lines(rng),
    }

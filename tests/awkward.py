"""Small test tables with edge-case values, ties and data skewed towards one company.

All data is synthetic, including the malformed timestamps, numbers and JSON.
"""

import json
import math
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.tables import week_date
from tierline.model.features import NUMERIC_FEATURES
from tierline.sources import schemas
from tierline.sources.schemas import Table

WEEKS = 22
START = datetime(2025, 10, 6)
COMPANIES = (
    "hot",
    "hot",
    "hot",
    "b",
    "B",
    " b",
    "",
    'é, "q"',
    "unknown_company",
    "bare",
    "late",
)
NAMES = (
    "open",
    "open",
    "close",
    "keep",
    "redo",
    "both",
    "Open",
    "open ",
    "",
    "session_start",
)
NON_FINITE = (None, math.nan, math.inf, -math.inf)

EDGE_CASE_TIMES = (
    None,
    "",
    "2025-11-09 23:59:59",
    "2025-11-02 01:30:00",
    "2026-03-08 02:30:00",
    "2025-11-31 10:00:00",
    "2026-02-29 10:00:00",
    "2025-11-3 10:00:00",
    "2025-11-03T10:00:00",
    "2025-11-03 10:00:00\n",
    " 2025-11-03 10:00:00",
    "2025-11-03 10:00:00.5",
    "2025-11-03 10:00:00.1234567",
    "2025-11-03 10:00:00Z",
    "2025-11-03 24:00:00",
    "2025-11-03 23:59:60",
    "2025-11-03",
    "0000-01-03 10:00:00",
    "２０２５-11-03 10:00:00",
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "-inf",
        "1,204.50",
        "12d",
        "3f",
        "0x10",
        "1e999",
    ),
    *(
        "$5",
        "1 2",
        ".",
        "-",
        "e5",
        "1_0",
        "٣",
        " 7",
        "6.5e1",
        ".5",
        "5.",
        "+2",
        "-3",
        "1.9",
    ),
    *(
        "\t85\r\n",
        "\x0b55\x0c",
        "0.005",
        "0.125",
        "-0.125",
        "1e30",
        "84.999",
        "4.7",
        "0.4",
    ),
)
EDGE_CASE_PAYLOADS = (
    *("", " ", "null", "[]", "17", "upstream timed out", "{}", '{"event":"open"'),
    '[{"event":"open","properties":{"time":1762164000},"event_time":"2025-11-03 10:00:00"}]',
    '{"event":"open","properties":{"time":1762164000},"event_time":"2025-11-03 10:00:00"} x',
    '{"event":"open","properties":{"time":1762164000},"event_time":"2025-11-03 10:00:00"}]',
    '{"event":"open","properties":{"time":1762164000},"event_time":"2025-11-03 10:00:00"},1',
    "{'event':'open','properties':{'time':1762164000},'event_time':'2025-11-03 10:00:00'}",
    '{"event":"open","properties":7,"event_time":7}',
    '{"Event":"open","Properties":{"time":1762164000},"Event_Time":"2025-11-03 10:00:00"}',
    ' {"properties":{"time":1762164000},"event_time":"2025-11-03 10:00:00"}\n',
)


class _RandomGenerator(Random):
    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.1
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def moment(self, company: str | None) -> datetime:
        """Return a random timestamp in the company's active weeks. Only the hot key spans all."""
        weeks = {"hot": range(WEEKS), "late": range(WEEKS - 2, WEEKS)}.get(
            company, (0, 1, 2, 3, 4, 5, 11, 12, 14, 15, 16)
        )
        return START + timedelta(
            weeks=self.choice(weeks), seconds=self.randrange(7 * 86400)
        )

    def delayed(self, timestamp: datetime) -> datetime:
        return timestamp + timedelta(days=self.mostly(0, (3, 20, 60), 0.2))


def _generate_invoice_lines(rng: _RandomGenerator) -> Iterator[dict]:
    prices = [Decimal(price) for price in ("0.10", "0.20", "15", "20", "85", "100")]
    for _ in range(700):
        company = rng.choice(COMPANIES)
        timestamp = rng.moment(company)
        row = {
            "invoice_no": rng.mostly(
                str(rng.randrange(5)), (None, "nan", "C1", "c1", " C1", "")
            ),
            "company_id": company,
            "customer_id": rng.mostly(
                rng.randrange(5), (None, -1, *range(100, 220)), 0.3
            ),
            "quantity": rng.mostly(1, (None, 0, -1, -3, 2, 2**31 - 1), 0.2),
            "unit_price": rng.mostly(
                rng.choice(prices), (None, Decimal(0), Decimal(-5))
            ),
            "invoice_date": rng.mostly(str(timestamp), EDGE_CASE_TIMES),
            "loaded_at": rng.delayed(timestamp),
        }
        yield from [row] * rng.mostly(1, (2, 3))


def _generate_product_events(rng: _RandomGenerator) -> Iterator[dict]:
    for event_id in range(2000):
        company = rng.mostly(rng.choice(COMPANIES), (None, "no_billing"), 0.05)
        timestamp = rng.moment(company)
        row = {
            "event_id": event_id,
            "company_id": company,
            "user_id": rng.mostly(
                f"u{rng.randrange(4)}", (None, "", "U1", 'a,"b"\nc ')
            ),
            "event_name": rng.mostly(rng.choice(NAMES), (None,), 0.05),
            "event_time": rng.mostly(str(timestamp), EDGE_CASE_TIMES),
            "duration_seconds": rng.mostly(
                rng.choice((0.0, -30.0, 60.0, 90.5)), NON_FINITE, 0.4
            ),
            "received_at": rng.delayed(timestamp),
        }
        yield from [row] * rng.mostly(1, (2,))


def _generate_connector_configs() -> list[dict]:
    defaults = {
        "session_start_event": "open",
        "session_end_event": "close",
        "accepted_output_events": ["keep", "both", None, "keep"],
        "rejected_output_events": ["redo", "both", "never_sent"],
        "duration_property": "timing.total",
    }
    configs = [
        {
            "company_id": "hot",
            "mixpanel": {"session_start_event": "old"},
            "output_contract": ["x"],
        },
        {
            "company_id": "hot",
            "mixpanel": defaults,
            "analytics_sources": ["m", None, "a", "m"],
        },
        {
            "company_id": None,
            "mixpanel": defaults,
            "amplitude": {"champion_user_rule": "min. 02 of 9"},
        },
        {
            "company_id": "b",
            "mixpanel": defaults
            | {"session_start_event": "", "session_end_event": "never_sent"},
            "amplitude": {
                "session_event": "Open",
                "champion_user_rule": "0",
                "active_user_event": "",
            },
            "output_contract": [],
        },
        {
            "company_id": "B",
            "mixpanel": defaults
            | {"session_end_event": "", "duration_property": "Time 'Spent'"},
            "amplitude": {"champion_user_rule": "99999999999999999999 visits"},
            "output_contract": [None, "active_users"],
        },
        {
            "company_id": " b",
            "output_contract": ["Active_Users", "data_sources", "", "", None],
        },
        {
            "company_id": "",
            "amplitude": {"champion_user_rule": "٣ visits", "session_event": ""},
        },
        {"company_id": "late", "mixpanel": defaults},
        {"company_id": "late"},
        {"company_id": "silent", "mixpanel": defaults},
    ]
    return [
        config | {"config_id": config_id} for config_id, config in enumerate(configs)
    ][::-1]


def _generate_vendor_exports(rng: _RandomGenerator) -> Iterator[dict]:
    for line_id in range(900):
        company = rng.choice(COMPANIES)
        timestamp = rng.moment(company)
        seconds = int((timestamp - datetime(1970, 1, 1)).total_seconds())
        event_name = rng.mostly(rng.choice(NAMES), (None, "é😀"))
        user_id = rng.choice(("7", "u", "", None))
        durations = {
            key: rng.mostly(
                rng.choice((60, 90.5)), (None, "60", True, [1], 1e22, 0), 0.3
            )
            for key in ("timing.total", "Time 'Spent'", "duration_seconds")
        }
        payload = {
            "event": event_name,
            "properties": {
                "distinct_id": rng.mostly(user_id, (7, 2**63 - 1)),
                "time": rng.mostly(
                    seconds, (None, str(seconds), seconds + 0.0, -1, 0, 2**62)
                ),
                "timing": {"total": 1},
                **durations,
            },
            "event_type": event_name,
            "user_id": user_id,
            "amplitude_id": rng.mostly(7, (None,), 0.3),
            "event_time": rng.mostly(f"{timestamp}.120", EDGE_CASE_TIMES, 0.2),
        }
        yield {
            "line_id": line_id,
            "company_id": company,
            "vendor": rng.mostly(
                rng.choice(("mixpanel", "amplitude")), ("Mixpanel", ""), 0.05
            ),
            "payload": rng.mostly(json.dumps(payload), EDGE_CASE_PAYLOADS, 0.2),
            "landed_at": rng.delayed(timestamp),
        }


def _generate_support_tickets(rng: _RandomGenerator) -> Iterator[dict]:
    for ticket_id in range(200):
        company = rng.mostly(rng.choice(COMPANIES), (None,))
        row = {
            "ticket_id": ticket_id,
            "company_id": company,
            "opened_at": rng.mostly(rng.moment(company), (None,)),
            "frustration": rng.choice((None, None, 5, 10, 20, 21, -4, 2**31 - 1)),
        }
        yield from [row] * rng.mostly(1, (2, 3))


def _generate_weekly_reports(rng: _RandomGenerator) -> Iterator[dict]:
    boundaries = (
        0.7,
        0.6,
        0.45,
        0.4,
        0.25,
        0.1,
        0.0,
        -0.05,
        -0.2,
        0.2,
        0.35,
        0.5,
        5.0,
        10.0,
        20.0,
    )
    samplers = {
        "double": lambda: rng.mostly(
            rng.mostly(rng.random(), boundaries, 0.5), NON_FINITE
        ),
        "bigint": lambda: rng.mostly(rng.randrange(50), (None,)),
        "boolean": lambda: rng.choice((True, False, False, None)),
    }
    for company in (*dict.fromkeys(COMPANIES), "😀", "～", "x", "y"):
        for week in range(WEEKS):
            row = {
                name: samplers[dtype]()
                for name, dtype in schemas.WEEKLY_REPORTS.columns.items()
                if dtype in samplers
            } | {
                "company_id": company,
                "week_start": week_date(week)
                + timedelta(days=rng.mostly(0, (-3,), 0.02)),
                "company_segment": rng.choice(("tools", "Tools", "it's", "", None)),
                "mrr": rng.mostly(
                    rng.uniform(50, 9000), (*NON_FINITE, 0.0, -80.0, 50.0), 0.2
                ),
                "events_per_session": 0.1,
                "support_ticket_count": None,
            }
            if week == WEEKS - 1 and company == "x":
                row["company_segment"] = "new"
            if rng.random() < 0.9:
                yield row
                # Add a second company with identical metrics to force ties in score and risk.
                if company in ("x", "y", "😀"):
                    yield row | {
                        "company_id": company * 2,
                        "bad_outcome_8w": samplers["boolean"](),
                    }


def _generate_model_terms(rng: _RandomGenerator) -> list[dict]:
    terms = {
        name: (1.0, 2.0, 40.0, rng.uniform(-1, 1)) for name in NUMERIC_FEATURES[2:]
    } | {
        "intercept": (3.0, 3.0, 3.0, -0.5),
        "mrr": (100.0, 3000.0, 3000.0, 0.2),
        "acceptance_rate": (0.5, 0.5, 0.0, -3.0),
        "net_revenue": (math.nan, 0.0, 1.0, 5.0),
        "segment=tools": (0.0, 0.0, 1.0, 0.4),
        "segment=it's": (9.0, 9.0, 9.0, -0.4),
        "segment=": (0.0, 0.0, 1.0, 0.1),
        "segment=unknown": (0.0, 0.0, 1.0, math.inf),
        "champion_user_score": (0.0, 0.0, 1.0, 5.0),
    }
    return [
        dict(zip(schemas.MODEL_TERMS.columns, (name, *rest)))
        for name, rest in terms.items()
    ]


def _generate_text_rows(
    rng: _RandomGenerator, table: Table, n_rows: int
) -> Iterator[dict]:
    ids = (None, None, "", " ", "unknown", "b", " b\t", "B", "é", "é", "😀", "～")
    words = (
        None,
        "",
        " ",
        " Lab One ",
        "ÉQUIPE Dix",
        "equipe",
        'Reviews, "Inc"',
        "😀",
        "～",
    )
    dates = (
        None,
        "",
        "soon",
        " 2026-02-23 ",
        "2026-02-16",
        "2026-02-09",
        "😀😀😀😀😀😀",
    )
    choices = {
        "feed": ("latest", "trend", "trend", "Latest", " trend"),
        "company_id": (*ids, *(f"c{i}" for i in range(14))),
        "final_credit_action": (
            None,
            "",
            "Monitor",
            " Monitor",
            "review",
            "Review",
            "Hold",
        ),
        "final_tier": ("1", "2", "3", "4", "3.99", "0", "two", None, "1e0", "1e30"),
        "data_sources": (None, "", ",", "a", " a , b,,\ta "),
        "behavioral_consent": (
            None,
            "",
            "True",
            " TRUE ",
            "yes",
            "1",
            "False",
            "true!",
        ),
        **dict.fromkeys(("scoring_date", "week_start", "submission_date"), dates),
        **dict.fromkeys(("company_name", "company_category", "company_segment"), words),
    }
    for row_no in rng.sample(range(-20, 5 * n_rows), n_rows):
        row = {
            name: rng.choice(choices.get(name, EDGE_CASE_NUMBERS))
            for name in table.columns
        }
        yield row | {"row_no": row_no}


def generate_tables() -> list[tuple[Table, list[dict]]]:
    """Return every input table with its deterministically generated rows."""
    rng = _RandomGenerator(7)
    return [
        (schemas.INVOICE_LINES, list(_generate_invoice_lines(rng))),
        (schemas.PRODUCT_EVENTS, list(_generate_product_events(rng))),
        (schemas.CONNECTOR_CONFIGS, _generate_connector_configs()),
        (schemas.VENDOR_EXPORTS, list(_generate_vendor_exports(rng))),
        (schemas.SUPPORT_TICKETS, list(_generate_support_tickets(rng))),
        (schemas.WEEKLY_REPORTS, list(_generate_weekly_reports(rng))),
        (schemas.MODEL_TERMS, _generate_model_terms(rng)),
        (
            schemas.COMPANY_NAMES,
            list(_generate_text_rows(rng, schemas.COMPANY_NAMES, 40)),
        ),
        (schemas.SCORE_FEED, list(_generate_text_rows(rng, schemas.SCORE_FEED, 600))),
        (schemas.SIGNAL_FEED, list(_generate_text_rows(rng, schemas.SIGNAL_FEED, 80))),
        (
            schemas.FINANCE_FEED,
            list(_generate_text_rows(rng, schemas.FINANCE_FEED, 80)),
        ),
        (
            schemas.APPLICATION_FEED,
            list(_generate_text_rows(rng, schemas.APPLICATION_FEED, 80)),
        ),
    ]

"""Small input tables of edge-case rows.

All data is synthetic, including the messages, names, addresses and numbers, and the
deliberately malformed JSON and spans.
"""

from tests.support import timestamp_at, make_creature_json, make_page_json, find_spans

API = "https://api.example"


def detail_url(creature_id) -> str:
    return f"{API}/creature/{creature_id}/"


def _make_response_rows(url, *attempts):
    return [
        (
            url,
            attempt,
            status,
            body,
            None if status is None else 20 * attempt,
            timestamp_at(minutes=25 * attempt + len(url)),
        )
        for attempt, (status, body) in enumerate(attempts, 1)
    ]


def _make_paginated_responses(endpoint: str, num_pages: int):
    urls = [
        f"{API}/{endpoint}?offset=0",
        *[f"{API}/{endpoint}?cursor={n * 7919 % 1009}" for n in range(1, num_pages)],
        None,
    ]
    return [
        row
        for n in range(num_pages)
        for row in _make_response_rows(
            urls[n], (200, make_page_json([detail_url(n % 9)], urls[n + 1]))
        )
    ]


API_RESPONSES = [
    # A listing with a retried page, an empty page, malformed entries and a pagination cycle.
    *_make_response_rows(
        f"{API}/a?offset=0",
        (
            200,
            make_page_json(
                [detail_url(1), detail_url(2), detail_url(1)], f"{API}/a?p=2"
            ),
        ),
    ),
    *_make_response_rows(
        f"{API}/a?p=2",
        (None, None),
        (200, "<html>"),
        (302, f'{{"next": "{API}/a?p=3"}}'),
    ),
    *_make_response_rows(
        f"{API}/a?p=3",
        (
            200,
            f'{{"n\\u0065xt": "{API}/a?p=4", "results": [null, 7, {{"name": "x"}}, {{"url": "{detail_url(3)}"}}]}}',
        ),
    ),
    *_make_response_rows(
        f"{API}/a?p=4",
        (200, make_page_json([detail_url(4), None, detail_url(5)], f"{API}/a?p=2")),
    ),
    # Listings that merge into the one above, link to themselves, end on an empty cursor or are not a JSON object.
    *_make_response_rows(
        f"{API}/b?offset=0", (200, make_page_json([detail_url(6)], f"{API}/a?p=4"))
    ),
    *_make_response_rows(
        f"{API}/c?offset=0", (200, make_page_json([detail_url(7)], f"{API}/c?offset=0"))
    ),
    *_make_response_rows(
        f"{API}/d?offset=0",
        (200, make_page_json([detail_url(8)], "")),
        (200, make_page_json([detail_url(66)], f"{API}/a?p=2")),
    ),
    *_make_response_rows(
        f"{API}/e?offset=0",
        (200, "[]"),
        (200, make_page_json([detail_url(66)], f"{API}/a?p=2")),
    ),
    # Failing listings: one has a page that succeeds only on the fourth attempt, the other a page that never responds.
    *_make_response_rows(
        f"{API}/f?offset=0", (200, make_page_json([detail_url(66)], f"{API}/f?p=2"))
    ),
    *_make_response_rows(
        f"{API}/f?p=2",
        (500, "{}"),
        (429, "{}"),
        (200, '{"next": '),
        (200, make_page_json([])),
    ),
    *_make_response_rows(
        f"{API}/g?offset=0", (200, make_page_json([detail_url(66)], f"{API}/nowhere"))
    ),
    *_make_response_rows(
        f"{API}/unlinked?p=9", (200, make_page_json([detail_url(66)]))
    ),
    *_make_paginated_responses("eight", 8),
    *_make_paginated_responses("long", 70),
    *_make_response_rows(
        detail_url(0),
        (
            200,
            make_creature_json(
                0, "zero", ("moss", "ember"), (90,) * 6, ("thorns", "glow", None)
            ),
        ),
    ),
    *_make_response_rows(
        detail_url(1), (200, make_creature_json(1, None, height="tall"))
    ),
    *_make_response_rows(
        detail_url(2),
        (
            200,
            make_creature_json(
                2, "twin", ("moss", "ember"), (90,) * 6, ("glow", "glow", "dusk")
            ),
        ),
    ),
    *_make_response_rows(
        detail_url(3), (203, make_creature_json(3)), (200, make_creature_json(3))
    ),
    *_make_response_rows(
        detail_url(4),
        (200, make_creature_json(4)[:-9]),
        (204, None),
        (200, make_creature_json(4)),
    ),
    *_make_response_rows(
        detail_url(5),
        (404, "{}"),
        (404, "{}"),
        (404, "{}"),
        (200, make_creature_json(5)),
    ),
    *_make_response_rows(detail_url(6), (200, None), (None, make_creature_json(6))),
    *_make_response_rows(detail_url(7), (200, '{"id": 7}')),
    *_make_response_rows(detail_url(66), (200, make_creature_json(66, stats=(1,)))),
    (detail_url(67), 3, 200, "3", None, timestamp_at(days=-1)),
]

API_RESPONSES_LATER = [
    # Of the listings that returned creature 7, only one succeeds again.
    *_make_response_rows(
        f"{API}/a?offset=0",
        (200, make_page_json([detail_url(n) for n in (0, 1, 2, 3, 5)])),
    ),
    *_make_response_rows(f"{API}/c?offset=0", (200, make_page_json([]))),
    *_make_response_rows(
        f"{API}/long?offset=0",
        (200, make_page_json([detail_url(66)], f"{API}/nowhere")),
    ),
    *_make_response_rows(
        detail_url(0),
        (
            200,
            make_creature_json(
                0, "zero", ("ember", "moss"), (90,) * 6, (None, "glow", "thorns"), new=1
            ),
        ),
    ),
    *_make_response_rows(detail_url(1), (500, "{}")),
    *_make_response_rows(
        detail_url(2),
        (
            200,
            make_creature_json(
                2, "twin", ("moss", "ember"), (90,) * 6, ("glow", "dusk", "dusk")
            ),
        ),
    ),
    *_make_response_rows(detail_url(3), (200, make_creature_json(3))),
    *_make_response_rows(detail_url(7), (200, make_creature_json(7))),
]

_PAYLOADS = [
    (detail_url(1), make_creature_json(1)),
    (detail_url(1), make_creature_json(1, height=8)),
    (detail_url(1), make_creature_json(1, height=8, types=("tide",))),
    (
        detail_url(1),
        make_creature_json(
            1, stats=(10, 10, 10, 10, 10, 11), abilities=("glow", "thorns", "thorns")
        ),
    ),
    (detail_url(1), make_creature_json(1)),
    (
        detail_url(2) + "/",
        make_creature_json(
            2, 'ré"né \U0001f409 ', height="7", weight=6.0, base_experience=2**31
        ),
    ),
    (
        detail_url(3)[:-1],
        make_creature_json(
            30,
            {"en": [1, "x"]},
            (None, 5, "moss"),
            (1, None, "2", 3.5, 2**31 - 1, 2**31 - 1),
        ),
    ),
    (
        detail_url(4),
        make_creature_json(
            4,
            types_=[None, "moss", {}, {"type": 3}, {"type": {"name": "ember"}}],
            stats_="none",
        ),
    ),
    (
        detail_url(5),
        make_creature_json(
            5,
            abilities_=[
                {"is_hidden": "yes", "ability": {"name": "a"}},
                {"is_hidden": True},
            ],
        ),
    ),
    (
        detail_url(6),
        make_creature_json(
            6, types_={"type": {"name": "moss"}}, lineage={"id": 99, "name": "parent"}
        ),
    ),
    (
        detail_url(7),
        make_creature_json(7, types_=None, stats_=[], base_experience=None, rarity=0.5),
    ),
    (detail_url("007"), make_creature_json(2**63 - 1, True, rarity="rare", ID=3)),
    (detail_url(8), make_creature_json("8")),
    (detail_url(9), make_creature_json(2**63)),
    (detail_url(10) + "?x=1", make_creature_json(10)),
    (detail_url("mossling"), make_creature_json(11)),
    (detail_url("-12"), make_creature_json(-12)),
    (detail_url("1" * 19), "\n {}\t"),
    (detail_url("13\n"), '{"\\u0069d": 13, "": 1, "a.b": [2]}'),
    (detail_url("١٤"), make_creature_json(14)[:-3]),
    ("15", make_creature_json(15) + " trailing"),
    ("///", make_creature_json(16) + "}"),
    ("", f"[{make_creature_json(17)}]"),
    (detail_url(18), "{'id': 18}"),
    (detail_url(19), "null"),
    (detail_url(20), ""),
    (detail_url(21), "<html></html>"),
    (detail_url(22), '{"id": 22, "height": tru, "weight": 3}'),
    (detail_url(23), '"{\\"id\\": 23}"'),
]

RAW_PAYLOADS = [
    *[
        (url, payload, timestamp_at(hours=n))
        for n, (url, payload) in enumerate(_PAYLOADS)
    ],
    (detail_url(1), make_creature_json(1), timestamp_at(0)),
    (detail_url(1) + "/", make_creature_json(1, "same-time"), timestamp_at(hours=4)),
    (detail_url(5), make_creature_json(5, "late-and-older"), timestamp_at(days=-3)),
    (detail_url(21), "<html></html>", timestamp_at(hours=26)),
]

CREATURE = [
    (1, "velmor-u", 7, 69, 64),
    (1, "velmor-u", 7, 69, 64),
    (2, "tov3k", 1, 2, None),
    (2, "gal'el", 1, 2, 200),
    (3, None, None, None, 90),
    (4, "ÉLAN ☆star", 1, 1, 120),
    (5, "", 1, 1, None),
    (6, "\U0001f409x", 1, 1, 30),
    (6, "\uff5ex", 1, 1, 30),
    (7, "childless", 1, 1, 1),
    (None, "nameless", 1, 1, 1),
    (None, None, None, None, None),
]

CREATURE_TYPE = [
    *[
        (1, "moss"),
        (1, "ember"),
        (2, "moss"),
        (2, "moss"),
        (3, "moss"),
        (3, None),
        (4, None),
    ],
    *[
        (5, "Moss"),
        (5, "moss "),
        (6, "moss"),
        (6, "tide"),
        (30, "moss"),
        (30, "tide"),
        (None, "moss"),
        (None, None),
    ],
]

_STAT_NAMES = ("vigor", "might", "guard", "arcane-might", "arcane-guard", "pace")
_STAT_VALUES = {1: 90, 2: 90, 3: 10, 6: 110, 30: 95, None: 5}

CREATURE_STATS = [
    *[
        (creature_id, name, value + n)
        for creature_id, value in _STAT_VALUES.items()
        for n, name in enumerate(_STAT_NAMES)
    ],
    *[
        (3, "vigor", 10),
        (3, "pace", 70),
        (4, "luck", 200),
        (4, None, 3),
        (5, "vigor", None),
    ],
]

CREATURE_ABILITY = [
    *[
        (creature_id, name, False)
        for creature_id in (1, 2, 6, 30, 77)
        for name in ("glow", "deep-root")
    ],
    *[(1, "glow", True), (1, "glow", False), (2, "GLOW", True)],
    *[(1, "thorns", None), (3, "thorns", True), (3, None, None)],
    *[
        (4, "calm", False),
        (5, "calm", False),
        (5, "\U0001f409", False),
        (5, "\uff5e", False),
        (7, "alone", True),
    ],
    *[(None, "glow", False), (6, "thorns", False), (77, "thorns", False)],
]

_TERMS = [
    *[
        ("Ada", "PERSON"),
        ("Ada Quill", "PERSON"),
        ("Quill Co.", "ORG"),
        ("Port Ada", "GPE"),
        ("Port Ada", "DATE"),
    ],
    *[
        ("Fuel+", "ORG"),
        ("(Holdings)", "ORG"),
        ("Café", "ORG"),
        ("\U0001f409", "ORG"),
        ("Ada", "PERSON"),
    ],
    *[("", "ORG"), (None, "ORG"), ("pay", None), None],
]

NER_MODELS = [
    ("base", True, _TERMS),
    ("late", False, [("Bo", "PERSON"), ("Ada", "ORG")]),
    ("bare", True, None),
    ("idle", True, []),
    ("never", False, _TERMS),
    ("fresh", False, _TERMS),
]

MODEL_VERSIONS = [
    ("base", 9, "Production", "run-9", "nine", 1_600_000_000_000),
    ("base", 2, "Production", "run-2", None, 1_600_000_000_120),
    ("base", 10, "Staging", "run-10", None, None),
    ("base", 3, None, None, None, -1),
    ("base", 1, "Archived", "run-1", None, 0),
    ("late", 1, "Production", "run-a", None, 1_741_499_999_999),
    ("late", 2, "None", "run-b", None, 1_741_487_400_000),
    ("bare", 1, "Production", "run-c", None, 5),
    ("bare", 2, "Staging", "run-d", None, 5),
    ("never", 1, "Production", "run-e", None, 5),
    ("never", 2, "Staging", "run-f", None, 5),
    ("Base", 4, "production", "run-g", None, 5),
    ("Base", 5, None, None, None, 5),
    ("fresh", None, None, None, None, None),
    ("empty", None, "Production", "run-h", None, 5),
]

_CALLS = [
    *[
        (100, "load", "base"),
        (200, "delete", "base"),
        (200, "delete", "base"),
        (300, "load", "base"),
    ],
    *[
        (300, "delete", "base"),
        (300, "load", "base"),
        (400, "load", "base"),
        (450, "LOAD", "base"),
    ],
    *[
        (50, "delete", "late"),
        (250, "delete", "late"),
        (150, "load", "late"),
        (260, "purge", "late"),
    ],
    *[
        (120, "delete", "bare"),
        (10, "delete", "never"),
        (350, "load", "fresh"),
        (360, "load", "fresh"),
    ],
    *[
        (1, "load", None),
        (1, "delete", None),
        (2, "load", "Base"),
        (3, "delete", "Base"),
        (4, "purge", ""),
    ],
]

MODEL_CALLS = [
    (n, timestamp_at(second), action, model, "5.1" if n % 2 else None)
    for n, (second, action, model) in enumerate(_CALLS, 1)
]

_TEXTS = [
    "\t\x1f\x85 Pay Ada Quill Co. $1,200.50 on June 3rd\u3000\n",
    "\U0001f409\U0001f409 €5,00 to Port Ada, 2025-13-45, May 123 $ 7",
    "Ada Quills, xAda Ada1 éAda (Holdings)(Holdings) Fuel+1 Fuel++ Cafés Café Bo",
    "\u200b",
    "\xa0 ",
    "",
    None,
]

_MODELS = ["base", "late", "bare", "idle", "never", "fresh", "Base", "", None]
_SECONDS = [0, 100, 120, 199.999999, 200, 300, 355, 86_400]

_REQUESTS = [
    (1000 - n, timestamp_at(second), _TEXTS[n % len(_TEXTS)], model)
    for n, (second, model) in enumerate(
        (second, model) for second in _SECONDS * 2 for model in _MODELS
    )
]
PREDICT_REQUESTS = [*_REQUESTS, *_REQUESTS[:12], *[_REQUESTS[0]] * 60]

_OVERSIZED_AMOUNT = "$" + "9" * 17
_PAYMENT_TEXT = "Ada paid Bo and Quill Co. $1,200.50 on June 3"
_PAYMENT_SPANS = find_spans(
    _PAYMENT_TEXT, PERSON="Ada|Bo", ORG="Quill Co.", MONEY="$1,200.50", DATE="June 3"
)
_MEETING_TEXT = '\U0001f409 Cy met "Bo"\r\nat Ada, 31 dollars '
_MEETING_SPANS = find_spans(
    _MEETING_TEXT, PERSON="Cy|Bo", ORG="Ada", MONEY="31 dollars"
)

PREDICTION_HISTORY = [
    ("9", _PAYMENT_TEXT, _PAYMENT_SPANS, "base", timestamp_at(days=-30)),
    ("10", _PAYMENT_TEXT, _PAYMENT_SPANS[1:], "base", timestamp_at(days=-30)),
    ("11", _PAYMENT_TEXT, _PAYMENT_SPANS[::-1] * 2, "late", timestamp_at(days=-28)),
    (
        "12",
        _PAYMENT_TEXT,
        _PAYMENT_SPANS[1:],
        "other",
        timestamp_at(days=-7, microseconds=1),
    ),
    ("14", _MEETING_TEXT, _MEETING_SPANS, "base", timestamp_at(days=-7)),
    (
        "0015",
        _MEETING_TEXT,
        [("MONEY", "€7", 0, 2), ("ORG", "Ada", -1, 2), ("GPE", "x", 3, 3)],
        "bare",
        timestamp_at(0),
    ),
    ("16", "", [], "base", timestamp_at(-0.25)),
    ("17", "", [], "idle", timestamp_at(-1)),
    (
        "18",
        "Di and Ed",
        [("PERSON", "Di", 0, 2), None, ("PERSON", "Ed", 1, 99)],
        "base",
        timestamp_at(-5),
    ),
    (
        "19",
        "Ed and Flo",
        [("PERSON", None, 0, 9), ("PERSON", "Ed", 0, 2), (None, "Flo", 7, 10)],
        "base",
        timestamp_at(-6),
    ),
    (
        "20",
        None,
        [
            ("PERSON", "Ed", None, 2),
            ("PERSON", "Gus", 0, None),
            ("MONEY", _OVERSIZED_AMOUNT, 0, 1),
        ],
        "base",
        timestamp_at(-7),
    ),
    (
        "21",
        "lone",
        [("MONEY", None, 0, 1), ("MONEY", "$5\n", 0, 1), ("PERSON", "Lone", 0, 4)],
        None,
        timestamp_at(-8),
    ),
    ("22", "no spans", None, "base", timestamp_at(-9)),
    (
        "23",
        "no time",
        [("MONEY", "$09,999,999,999,999,999.99", 0, 1), ("ORG", "", 0, 2**31 - 1)],
        "base",
        None,
    ),
    ("9" * 19, "long id", [("", "long", 0, 4)], "base", timestamp_at(days=-20)),
    ("x-99", "odd id", [], "base", timestamp_at(days=-20)),
]

_RUNS = [
    (timestamp_at(-1, days=-30), "base", "9", "PERSON,ORG", 2, 5.0, len(_PAYMENT_TEXT)),
    (
        timestamp_at(days=-30),
        "base",
        "09",
        "PERSON,,ORG,ORG",
        None,
        5.0,
        len(_PAYMENT_TEXT),
    ),
    (
        timestamp_at(-1.000001, days=-28),
        "late",
        "2",
        "none",
        0,
        100.0,
        len(_PAYMENT_TEXT),
    ),
    (timestamp_at(0.000001, days=-28), "late", "2", None, 0, 100.5, len(_PAYMENT_TEXT)),
    (
        timestamp_at(-0.5, days=-7),
        "base",
        "10",
        "DATE,ORG",
        2,
        float("nan"),
        len(_MEETING_TEXT),
    ),
    (timestamp_at(-0.5), "bare", None, "ORG", 1, float("inf"), len(_MEETING_TEXT) + 1),
    (timestamp_at(-1.25), "base", "10", "DATE", 1, None, 0),
    (timestamp_at(-5.5), "base", "11", ",", 0, float("-inf"), 9),
    (timestamp_at(-9), "base", "12", "GPE,none", 2, 250.0, 8),
    (timestamp_at(-9), None, "12", "GPE", 1, 1.0, 8),
    (timestamp_at(minutes=15), "base", "unknown", "GPE", 1, 0.0, None),
    (timestamp_at(minutes=14), "base", "1" * 10, "GPE", 1, 7.5, 300),
    *[
        (
            timestamp_at(days=-2, minutes=n),
            "idle",
            "1",
            "ORG",
            1,
            2.0 + n // 2,
            10 + n // 2,
        )
        for n in range(21)
    ],
]

PREDICTION_RUNS = [
    (f"run-{n}", ts, f"predict-{model}", model, *rest)
    for n, (ts, model, *rest) in enumerate(_RUNS)
]

DOCUMENTS = [
    (
        1,
        "  \U0001f409 write to a.b_c@mail.example.org. or 10.0.0.1, 555-01234abc@x.example ",
    ),
    (2, "1.2.3.4@x.example 1234.1.1.1234 a@b@c.example x@nodot 555-0100555-0101"),
    (3, "1.2.3.4@x.example 1234.1.1.1234 a@b@c.example x@nodot 555-0100555-0101"),
    (4, "a@b.example_c@d.example"),
    (5, "nothing here"),
    (6, ""),
    (7, None),
]

TABLES = {
    "api_responses": API_RESPONSES,
    "api_responses_later": API_RESPONSES_LATER,
    "raw_payloads": RAW_PAYLOADS,
    "creature": CREATURE,
    "creature_type": CREATURE_TYPE,
    "creature_stats": CREATURE_STATS,
    "creature_ability": CREATURE_ABILITY,
    "ner_models": NER_MODELS,
    "model_versions": MODEL_VERSIONS,
    "model_calls": MODEL_CALLS,
    "predict_requests": PREDICT_REQUESTS,
    "prediction_history": PREDICTION_HISTORY,
    "prediction_runs": PREDICTION_RUNS,
    "documents": DOCUMENTS,
}

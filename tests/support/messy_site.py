"""Synthetic test data for a small site, with far more data quality issues than a real event log.

Values are drawn from low-cardinality lists so that user IDs collide, timestamps tie, and time
gaps fall exactly on, just below and just above the thresholds that jobs apply.
"""

from random import Random

from readtrail.functions.dates import HOUR_US, MINUTE_US, SECOND_US
from tests.support.tables import as_json, entry, event, export_lines, reexport

DAYS = """
    20201031 20201101 20201102 20201103 20201201 20201202 20201230 20201231 20210101 20210102
    20210103 20210104 20210125 20210130 20210131 20210201
""".split()
BAD_DATES = (
    None,
    "",
    "20210229",
    "20211301",
    "2021-01-02",
    "2021012",
    "20210102\n",
    "２０２１０１０２",
)
OFFSETS_US = [
    minutes * MINUTE_US + delta_us
    for minutes in (0, 1, 9, 10, 11, 30, 40, 70, 600, 1439)
    for delta_us in (-1, 0, 0, 1, 20 * SECOND_US)
]
EVENT_NAME_WEIGHTS = {
    "page_view": 40,
    "session_start": 16,
    "add_to_cart": 10,
    "purchase": 8,
    "scroll": 8,
    "user_engagement": 6,
    "begin_checkout": 4,
    "view_item": 2,
    "view_item_list": 1,
    "site_search": 2,
    "pdf_download": 1,
    "Page_View": 1,
    "purchase ": 1,
    None: 2,
}
SECTIONS = (
    "journal",
    "cme",
    "cme",
    "symposium",
    "news/cme",
    "guide",
    "product",
    "CME",
    "about",
)
EDGE_CASE_URLS = (
    *(
        "",
        "/",
        "//",
        "?",
        "/?/",
        " ",
        "https://h/cme/",
        "https://h/cme//",
        "https://h/news/a/\n",
    ),
    *(
        "https://h/a?x\ny/",
        "https://h/news/\U0001f600",
        "https://h/news/�",
        "HTTP://H:80/x",
    ),
    *(
        "https://h/guide/top_10%",
        "https://h/guide/topX10Y",
        "https://h/it's/${a}\\",
        "x" * 3000,
    ),
)
REFERRERS = (
    *(
        "",
        "https://h/a",
        "HTTPS://H",
        "http://other.example:8/",
        "https://",
        "https://ÄB.test#x",
    ),
    *("ftp://h", " https://h", "https://www.h?q", "http://line\nbreak/"),
)
ORIGINS = (
    *[("search", "organic")] * 3,
    *[
        ("letter", "email", "winter"),
        ("letter", "email", None),
        ("search", "cpc", "winter"),
    ]
    * 2,
    *[
        ("(direct)", "(none)"),
        ("(direct)", None),
        ("forum", "social"),
        (None, "referral"),
    ],
    *[("partner", "(none)"), ("search", "Organic"), (None, None), ("", ""), ()],
)


def _random_url(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice((None, None, None, *EDGE_CASE_URLS))
    page = int(rng.paretovariate(0.8)) % 12
    return f"https://h/{rng.choice(SECTIONS)}/p{page}" + rng.choice(
        ("", "", "/", "/?a=/")
    )


def _random_extra_params(rng: Random) -> list[dict | None]:
    common_params = [
        entry("ga_session_number", rng.choice((0, 1, 1, 2, 7))),
        entry("session_engaged", rng.choice((0, 1, "1"))),
        entry("percent_scrolled", rng.choice((-5, 10, 25, 50, 74, 75, 100))),
        entry("page_referrer", rng.choice(REFERRERS)),
        entry(
            "page_title",
            rng.choice(("Heart care", "HEART CARE", "Lung care", "", "Straße")),
        ),
        entry("search_term", rng.choice(("heart", "Lung ", "kidney", "?"))),
        entry("entrances", 1),
    ]
    edge_case_params = [
        entry("ga_session_id", rng.choice((1, "1"))),
        entry("engagement_time_msec", rng.choice((5000, 5000.0))),
        entry("page_location", "https://h/cme/p1"),
        entry(
            "score", rng.choice((0.5, -2.25, float("nan"), float("inf"), float("-inf")))
        ),
        entry("score", 1.5, "float_value"),
        {"key": "score", "value": {"float_value": 3.0, "double_value": 4.0}},
        {
            "key": rng.choice(("score", "ga_session_id")),
            "value": rng.choice((None, {})),
        },
        {"key": "score", "value": {}},
        entry(None, 3),
        None,
    ]
    return rng.sample(common_params, 2) + rng.choices(
        edge_case_params, k=rng.choice((0, 0, 0, 1, 3))
    )


def _random_event(rng: Random, day: str) -> dict:
    user = rng.choice(
        ("shared", "shared", rng.choice((None, "", "é", "m1")), "u", "u", "u")
    )
    if user == "u":
        user += str(rng.randrange(40))
    if user is None or rng.random() < 0.25:
        session_id = rng.choice((None, None, 0, -1, 1, 2**62))
    else:
        session_id = int(day) * 100 + (len(user) + rng.randrange(9)) % 10
    row = event(
        rng.choices(list(EVENT_NAME_WEIGHTS), list(EVENT_NAME_WEIGHTS.values()))[0],
        user,
        session_id,
        day=day,
        at=rng.choice(OFFSETS_US) + rng.choice((0, 0, 0, 24 * HOUR_US)),
        ms=rng.choice((None, None, None, 0, 1, 50, 5000, 10000, 7_200_000)),
        url=_random_url(rng),
        origin=rng.choice(ORIGINS),
        params=_random_extra_params(rng),
        user_id=rng.choices((None, "", f"m{rng.randrange(150)}"), (96, 2, 2))[0],
        platform=rng.choice(("WEB", "WEB", "IOS", None)),
        geo=rng.choice((None, {}, {"country": "A", "region": "a"}, {"country": "B"})),
        device=rng.choice(
            (None, {"category": "mobile"}, {"category": "tv", "browser": "x"})
        ),
    )
    rng.shuffle(row["event_params"])
    corrupt_values = {
        "event_date": rng.choice((*BAD_DATES, *DAYS)),
        "event_timestamp": None,
        "event_params": rng.choice((None, [])),
    }
    return row | {
        column: value for column, value in corrupt_values.items() if rng.random() < 0.04
    }


def generate_messy_events(
    rng: Random, num_events: int, days: list[str] = DAYS
) -> list[dict]:
    """Generate events in random order, plus 10% duplicates in the same or a different shard."""
    events = [_random_event(rng, rng.choice(days)) for _ in range(num_events)]
    for row in rng.choices(events, k=num_events // 10):
        shard_date = rng.choice((row["shard_date"], rng.choice(days)))
        events.append({**row, "shard_date": shard_date})
    rng.shuffle(events)
    return events


def _random_export_lines(rng: Random) -> list[dict]:
    malformed_lines = [
        "",
        " ",
        "null",
        "7",
        "[]",
        "{",
        '{"geo": "x"}',
        '{"event_timestamp": "1"}',
        "{} {}",
    ]
    rows = []
    for day in ("20210131", "20210202", "20210203"):
        json_lines = [as_json(row) for row in generate_messy_events(rng, 80, [day])]
        json_lines = [
            line for line in json_lines if "NaN" not in line and "Infinity" not in line
        ]
        rows += export_lines(
            [*json_lines, *malformed_lines, json_lines[0][:-1], "{}"],
            day,
            len(rows) + 1,
        )
    return rows + export_lines(malformed_lines, "20210130", len(rows) + 1)


def generate_messy_tables(seed: int, num_events: int = 3000) -> dict[str, list[dict]]:
    rng = Random(seed)
    events = generate_messy_events(rng, num_events)
    reexported_days = ["20201102", "20201115", "20210131", "20210201"]
    retained_events = [
        row
        for row in events
        if row["shard_date"] in reexported_days and rng.random() < 0.8
    ]
    pages = [
        f"https://h/{section}/p{page}"
        for section in sorted({*SECTIONS})
        for page in range(6)
    ]
    categories = ("Journal", "Module", "Navigation", "Other", "É", None)
    path_fragments = (
        "_10%",
        "/cme/",
        "it's/${a}\\",
        "/cme/p1",
        ".",
        "\U0001f600",
        "/cme/",
        "/news",
    )
    source_medium_pairs = (
        ("letter", "email"),
        (None, "cpc"),
        ("search", None),
        ("", ""),
        (None, "cpc"),
    )
    stages = (
        ("course", "page_view", "/cme/"),
        ("single", "session_start", ""),
        ("course", "page_view", None),
        ("course", "never_sent", None),
        ("course", "purchase", "_10%"),
    )
    return {
        "web_events": events,
        "reexported_events": [
            *reexport(
                [
                    *retained_events,
                    *retained_events[:9],
                    *generate_messy_events(rng, 100, reexported_days),
                ],
                hour=2,
            ),
            *reexport(generate_messy_events(rng, 50, reexported_days[:2]), hour=1),
        ],
        "export_lines": _random_export_lines(rng),
        "content_taxonomy": [
            {"page_path": page, "content_category": rng.choice(categories)}
            for page in (*pages, "", "https://h/cme/p7/")
        ],
        "category_rules": [
            {
                "rule_id": 5 - n,
                "path_fragment": fragment,
                "content_category": f"Rule's {n}",
            }
            for n, fragment in enumerate(path_fragments)
        ],
        "channel_rules": [
            {
                "rule_id": -n,
                "match_source": source,
                "match_medium": medium,
                "channel_group": str(n),
            }
            for n, (source, medium) in enumerate(source_medium_pairs)
        ],
        "funnel_stages": [
            {
                "stage_id": n,
                "funnel_name": funnel_name,
                "stage_label": f"Step {n}",
                "event_name": event_name,
                "path_fragment": fragment,
            }
            for n, (funnel_name, event_name, fragment) in enumerate(stages)
        ],
    }

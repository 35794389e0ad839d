"""Random edge-case input tables with low cardinality, so nulls, ties and duplicates are common.

All data is synthetic, and the malformed JSON and CSV payloads are intentional.
"""

import json
import random
from datetime import date, datetime

from tests.builders import (
    NOON,
    STATES,
    Record,
    at,
    make_feed_json,
    feed_record,
    make_payload_rows,
    may_date,
    polls,
)

_STATION_VALUES = {
    "station_name": [
        None,
        "",
        "Inn",
        "inn",
        "Émile's Garage",
        "\U0001f50c Hub",
        "� Hub",
    ],
    "updated_at": [
        None,
        NOON,
        at(microseconds=1),
        at(days=-6),
        at(days=-1),
        at(hours=-12.5),
    ],
    "date_last_confirmed": [None, may_date(1), date(2025, 1, 1)],
    "latitude": [None, 0.0, 40.0, 40.0003, 40.13, -0.01, 90.0, 90.5],
    "longitude": [None, 0.0, -100.0, -100.1, 180.0, -180.0, 200.0],
    "street_address": [None, "", "1 Main St", "1 main st"],
    "city": [
        None,
        "",
        "  ",
        "\t",
        "ashby",
        " ASHBY ",
        "Ashby\xa0",
        "upper-o'BREN",
        "ÉLAN",
    ]
    + ["st.ives (east)", "a=b`c_d", "new  town", "New Town", "2nd ward/weir"],
    "state": [None, "", "AL", "AL", "al", "BI", "Ce", " AL", "FI", "ZZ"],
    "zip": [None, "", "01234", "1234"],
    "ev_level1_evse_num": [None, None, 0, 1, -3],
    "ev_level2_evse_num": [None, 2, 5_000_000_000, -1],
    "ev_dc_fast_num": [None, None, None, None, 0, 4, -2],
    "ev_connector_types": [
        None,
        "",
        ",",
        "AC5",
        "ac5, AC5 ,duo",
        "DUO,,\tDCX",
        " , SLIM",
    ],
    "status_code": [None, "", "E", "E", "E", "P", "T", "T", "e", "E "],
    "access_code": [None, "public", "Public", ""],
    "ev_network": [None, "", "Volt", "volt", "Volt ", "Ñet"],
    "ev_pricing": [None, "", "Free", "$0.30/kWh\nidle fee $0.40/min"],
    "facility_type": [None, "", "LODGING", "CAR_PARK"],
    "open_date": [
        None,
        date(1994, 12, 31),
        date(1995, 1, 1),
        date(2021, 6, 1),
        date(2025, 5, 1),
    ]
    + [
        date(2026, 4, 30),
        may_date(1),
        may_date(2),
        date(2026, 12, 31),
        date(2027, 1, 1),
    ],
}

_INVALID_VALUES = [
    {"id": None},
    {"id": "7"},
    {"id": 7.0},
    {"id": 2**63},
    {"ev_dc_fast_num": ""},
    {"ev_level2_evse_num": True},
    {"latitude": "40.1", "longitude": ""},
    {"open_date": "2026-02-30"},
    {"open_date": "2026-2-3"},
    {"date_last_confirmed": 20260101},
    {"updated_at": "2026-05-01T12:00:00"},
    {"updated_at": "2026-13-01T12:00:00Z"},
    {"ev_connector_types": "AC5"},
    {"ev_connector_types": ["AC5", None]},
    {"ev_connector_types": [5]},
    {"zip": 1234},
    {"city": {"city": "Ashby"}},
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)

    def random_station(id_limit: int) -> Record:
        fields = {
            name: rng.choice(choices) for name, choices in _STATION_VALUES.items()
        }
        return {"id": rng.randrange(-2, id_limit), **fields}

    def with_duplicates(rows: list) -> list:
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    def perturb(row: Record) -> Record:
        name = rng.choice([*_STATION_VALUES, "status_code", "status_code", "state"])
        return row | {name: rng.choice(_STATION_VALUES[name])}

    stations = [random_station(200) for _ in range(300)]
    updates = [random_station(260) for _ in range(150)] + [
        random_station(10) for _ in range(150)
    ]
    updates = with_duplicates(updates + [perturb(row) for row in updates[::5]])
    arrival_times = [NOON, at(days=2), at(days=1.1)]
    return {
        "stations": with_duplicates(stations + [perturb(row) for row in stations[::5]]),
        "station_updates": [
            {"update_id": update_id, "received_at": rng.choice(arrival_times), **row}
            for update_id, row in enumerate(updates)
        ],
        "station_snapshots": with_duplicates(
            _make_snapshots(rng, [random_station(70) for _ in range(60)], perturb)
        ),
        "ev_registrations": with_duplicates(_make_registrations(rng)),
        "state_population": with_duplicates(_make_population(rng)),
        "feed_polls": _make_polls(),
        "station_payloads": _make_station_payloads(rng),
        "population_payloads": _make_population_payloads(),
        "reference_files": _make_csv_revisions(),
    }


def _make_snapshots(
    rng: random.Random, stations: list[Record], perturb
) -> list[Record]:
    rows = []
    for day in (2, 3, 6, 7, 8, 20):
        stations = [perturb(row) if rng.random() < 0.4 else row for row in stations]
        snapshot = [row for row in stations if rng.random() < 0.85]
        snapshot += [perturb(row) for row in snapshot[::7]]
        rows += [{"snapshot_date": may_date(day), **row} for row in snapshot]
    return rows


def _make_registrations(rng: random.Random) -> list[tuple]:
    names = [None, "Alder", "Alder", "alder", "Birch", "Cedar", "Dogwood", "Birch "]
    years = [None, 1990, 2020, 2021, 2023]
    counts = [None, 0, -50, 100, 100, 700]
    rows = [tuple(map(rng.choice, (names, years, counts, counts))) for _ in range(60)]
    return (
        rows
        + [("Alder", 2024, 900, 100)] * 2
        + [("Elm", 2024, 5, 5), ("Birch", 2024, 400, 0)]
    )


def _make_population(rng: random.Random) -> list[tuple]:
    codes = [None, "01", "1", "02", "05", "99"]
    counts = [None, 0, -1, 1000, 250_000]
    # The first timestamp falls in a DST gap in the test session's time zone.
    load_times = [datetime(2025, 3, 9, 2, 30), datetime(2024, 1, 1)]
    choices = (codes, [None, "Somewhere"], counts, [None, 2023, 2024], load_times)
    return [tuple(map(rng.choice, choices)) for _ in range(24)]


def _make_polls() -> list[tuple]:
    invalid_bodies = [
        '{"last_updated": 5}',
        '{"last_updated": "z"',
        "<html>",
        None,
        '["z"]',
    ]
    rows = polls("a", "a", "b", "a", "c", "d", "e", "", "f", None, "f", "g")
    return rows + [(20 + i, NOON, 200, body) for i, body in enumerate(invalid_bodies)]


def _make_station_payloads(rng: random.Random) -> list[tuple]:
    def valid_record() -> Record:
        return feed_record(
            rng.randrange(20),
            without=rng.choice([(), ("ev_connector_types",), (), ("country",)]),
            state=rng.choice(["AL", "bi", " AL", "", None, "CE", "XI"]),
            city=rng.choice(["", " ", "Élan", 'say "hi"\n', None]),
            latitude=rng.choice([40, 40.123456, 1e-7, None]),
            updated_at=rng.choice(
                ["", None, "2026-05-01T23:30:00.25-07:00", "2026-01-01T00:00:00Z"]
            ),
            open_date=rng.choice(["", None, "2024-02-29"]),
            ev_dc_fast_num=rng.choice([None, 0, 3, -1]),
            ev_connector_types=rng.choice([None, "", [], ["DUO", " ac5", "DUO"]]),
            status_code=rng.choice(["E", "E", "P", "T", "e", None]),
            operator=rng.choice([{"id": "x", "city": None}, None, ""]),
        )

    def valid_json() -> str:
        return make_feed_json(*(valid_record() for _ in range(30)))

    invalid_records = [feed_record(**values) for values in _INVALID_VALUES]
    invalid_records += [
        feed_record(without=["city", "id"], operator={"city": "Ashby"}),
        None,
        5,
        [],
    ]
    malformed = [
        None,
        "",
        "null",
        f"[{valid_json()}]",
        valid_json()[:-9],
        valid_json() + " {}",
    ]
    count_mismatches = [
        make_feed_json(valid_record(), total_results=total)
        for total in (2, "1", 1.0, None)
    ]
    count_mismatches += [
        make_feed_json(fuel_stations={"id": 1}),
        '{"total_results": 0}',
    ]
    return make_payload_rows(
        *(
            (poll_id, valid_json())
            for poll_id in (1, 1, 2, 3, 4, 5, 6, 9, 9, 10, 11, 20)
        ),
        (3, make_feed_json(valid_record(), *invalid_records, valid_record())),
        *((5, body) for body in malformed),
        *((6, body) for body in count_mismatches),
        (8, make_feed_json()),
        (9, json.dumps(json.loads(valid_json()), indent=1, sort_keys=True)),
    )


def _make_population_payloads() -> list[tuple]:
    valid_rows = [[], ["Alder ", "+1000", "01"], [None, "-5", "02", "x"]]
    valid_rows += [["", "007", "5"], ["A", "9", "01"]]
    invalid_rows = [
        ["A", "1"],
        ["A", "1.5", "01"],
        ["A", 1, "01"],
        ["A", None, "01"],
        None,
        "A",
    ]
    bodies = [json.dumps([["header"], ["Old", "1", "01"]]), json.dumps(valid_rows)]
    bodies += [json.dumps([*valid_rows, row]) for row in invalid_rows]
    bodies += [None, "{}", json.dumps(valid_rows)[:-1], json.dumps(valid_rows) + "]"]
    rows = [(i, at(days=i), 200, body) for i, body in enumerate(bodies)]
    return rows + [
        (98, NOON, 429, json.dumps(valid_rows)),
        (99, NOON, None, json.dumps(valid_rows)),
    ]


def _make_csv_revisions() -> list[tuple]:
    states = "state_fips,state_name,state_abbr,census_region\r\n\r\n"
    states += (
        "".join(",".join(row) + "\r\n" for row in STATES)
        + '85,"Xi, ""Outer"" ",XI,\r\n'
    )
    registrations = "\nstate_name,registration_year,bev_count,phev_count\n"
    registrations += 'Alder,2024,"12",-3\nAlder,2024,12,\n,,,\n'
    registrations += ' Birch,2020,1,1\n"",2021,0,0\nCedar,,4,5'
    invalid_numbers = ('"1,000"', "+1", " 1")
    bodies = [
        ("states.csv", states.replace("Alder", "Old Alder")),
        ("states.csv", states),
        ("registrations.csv", registrations),
        *(
            ("states.csv", states + suffix)
            for suffix in ("86,Yew,YE", "86,Yew,YE,West,", " ")
        ),
        ("states.csv", states.replace("state_fips", "fips")),
        ("States.csv", states.replace("Alder", "Other")),
        *(
            ("registrations.csv", f"{registrations}\nElm,2024,{n},1")
            for n in invalid_numbers
        ),
        ("registrations.csv", None),
        ("registrations.csv", ""),
    ]
    return [(i, name, NOON, body) for i, (name, body) in enumerate(bodies)]

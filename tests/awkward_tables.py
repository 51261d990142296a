"""Generate small random input tables with duplicate keys and mostly edge-case values.

All content, including the deliberately corrupted text and JSON, is synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from wellhouse.operators.periods import OPEN_END

BLANKS = [None, "", "  "]
WELL_IDS = [f"W{number}" for number in range(30)] + ["w1", "W1 ", "Ŵ😀", "W" * 31]
COMPANIES = [
    "A",
    "A",
    "B",
    "C",
    "D",
    "E",
    "F",
    "a",
    "A ",
    " A",
    "é",
    "É",
    "NEWCO",
    "\t",
    "ELEVEN_LONG",
    *BLANKS,
]
STATUSES = ["Issued", "ISSUED", "Amended", "Issued ", *BLANKS]
MODES = [
    "FLOWING",
    "FLOWING",
    "PUMPING",
    "SUSPENDED",
    "ABANDONED",
    "flowing",
    "Blank",
    *BLANKS,
]
FLUIDS = ["GAS", "OIL", " GAS", "N/A", "N/A  ", " N/A", "n/a", "Blank", *BLANKS]
FIELDS = ["F1", "F2", *BLANKS]
DATES = [
    "20240131",
    "20240229 ",
    "20231105",
    "20240615",
    "20230229",
    "00000101",
    "15821010",
    "29991231",
    " 2024013",
]
BAD_DATES = [
    "2024-01-31",
    "240131",
    " 20240131",
    "２０２４０１３１",
    "+2024013",
    "2024013\n",
    *BLANKS,
]
NUMBERS = [
    "1",
    "01383.00",
    " 7.5 ",
    "+.5",
    "5.",
    "0",
    "-0.004",
    "1.235",
    "1.2349",
    "99999999.994",
]
BAD_NUMBERS = [
    "-0.005",
    "-12",
    "99999999.995",
    "1e3",
    "1,5",
    "NaN",
    ".",
    "+",
    "1 2",
    "\t1",
    "1\n",
    "٣",
    "1d",
    *BLANKS,
]
DEPTH_VALUES = [
    None,
    *map(Decimal, ["0.00", "0.01", "812.40", "812.40", "99999999.99"]),
]
BAD_PERIODS = [
    "2025",
    "2025-03",
    "2025-02-30",
    "2025-03-07 ",
    "2025-3-7",
    "0000-01-01",
    "zzz",
    "",
    None,
]
BAD_BODIES = [
    None,
    "",
    "<html>down</html>",
    "null",
    '{"error": 429}',
    '{"response": {"total": "9", "data": null}}',
    '{"response": {"total": "9", "data": {"period": "2025-03-07"}}}',
    '{"Response": {"data": []}}',
    '{"response": {"data": [{"period": "2025-03-07", "value": "1"}]}',
    '{"response": {"data": [{"period": "2025-03-07", "value": "1"}]}} trailing',
    "{'response': {'data': []}}",
]
# Daylight saving time starts on the second of these dates in the test session's time zone.
RUN_DATES = [date(2025, 3, 7), date(2025, 3, 9), date(2025, 3, 10), date(2025, 3, 11)]
HISTORY_DATES = [
    date(2023, 12, 31),
    *(
        date(2024, *month_day)
        for month_day in [(1, 31), (6, 29), (6, 30), (7, 1), (9, 30)]
    ),
]
PRICE_DATES = sorted(
    {
        *RUN_DATES,
        *HISTORY_DATES,
        *(date(2023, 10, 1) + timedelta(days=29 * n) for n in range(14)),
    }
)
SERIES = ["CRUDE_REF", "CRUDE_REF", "crude_ref", "FLAT"]


def generate_tables(seed):
    """Generate rows for all nine input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "well_extracts": _generate_extracts(rng),
        "registry_lines": _generate_lines(rng),
        "price_pages": [_generate_page(rng, page_id) for page_id in range(70)],
        "dim_operator": [
            _generate_operator_version(rng, key)
            for key in rng.sample(range(1, 500), 70)
        ],
        "dim_well": [
            _generate_well_version(rng, key) for key in rng.sample(range(1, 500), 130)
        ],
        "dim_licence_status": list(enumerate(["Issued", "Unused", ""], 3)),
        "dim_well_type": [
            (key, *rng.choices(["GAS", "FLOWING", "", None], k=2))
            for key in range(1, 16)
        ],
        "fact_oil_price": _generate_prices(rng),
        "well_snapshots": [
            _generate_snapshot_row(rng, day, key)
            for day in HISTORY_DATES
            for key in range(1, rng.randint(8, 50))
        ],
    }


def _biased_choice(rng, common_values, rare_values):
    return rng.choice(common_values if rng.random() < 0.85 else rare_values)


def _random_well_state(rng, well_id):
    """Generate attributes that are mostly stable per well, so merges see both changed and unchanged wells."""
    state_rng = random.Random(str(well_id)) if rng.random() < 0.7 else rng
    operator = state_rng.choice(COMPANIES)
    return {
        "operator_code": operator,
        "licensee_code": _random_licensee(rng, operator),
        "well_stat_code": state_rng.choice(["1", "2", rng.choice(["", None])]),
        "mode_desc": state_rng.choice(MODES),
        "well_name": rng.choice(["NAME", " NAME\t ", "😀" * 50, "N" * 51, *BLANKS]),
        "field_code": rng.choice(FIELDS),
        "fluid_desc": rng.choice(FLUIDS),
    }


def _random_licensee(rng, operator):
    licensees_by_operator = {
        "B": ["", None],
        "C": [None],
        "D": ["A"],
        "E": ["E"],
        "F": [""],
    }
    return _biased_choice(
        rng, licensees_by_operator.get(operator, COMPANIES), COMPANIES
    )


def _generate_extracts(rng):
    rows = []
    for row_id in rng.sample(range(1000), 200):
        run_date = rng.choice(RUN_DATES[:3])
        well_id = _biased_choice(rng, WELL_IDS, ["W0", *BLANKS])
        state = _random_well_state(rng, well_id)
        delay = timedelta(minutes=rng.choice([0, 59, 150, 1439, 1440, 3030]))
        row = {
            **state,
            "row_id": row_id,
            "run_date": run_date,
            "landed_at": datetime.combine(run_date, time()) + delay,
            "uwi_display_format": well_id,
            "license_no": _biased_choice(
                rng, [str(number) for number in range(80)], BLANKS
            ),
            "licence_status": rng.choice(STATUSES),
            "license_issue_date": _biased_choice(rng, DATES, BAD_DATES + [None] * 3),
            "fin_drl_date": rng.choice(DATES + BAD_DATES),
            "well_stat_date": rng.choice(DATES + BAD_DATES),
            "well_total_depth": _biased_choice(rng, NUMBERS, BAD_NUMBERS),
            "fluid_short_desc": state["fluid_desc"],
            "mode_short_desc": state["mode_desc"],
            "type_short_desc": rng.choice(["N/A", ""]),
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 2, 3])
    return rows


def _generate_lines(rng):
    def generate_line():
        fields = rng.choices(
            ["", " ", "007", '"', "a,b", "\\", "é"],
            k=rng.choice([24, 24, 24, 23, 25, 1]),
        )
        text = _biased_choice(
            rng,
            ["\t".join(fields)],
            ["", "UWI_DISPLAY_FORMAT", "UWI_DISPLAY_FORMAT\tX", "\t" * 23],
        )
        return text + rng.choice(["", "", "\r", "\r\r"])

    return [
        (line_id, f"file_{line_id % 2}.txt", generate_line()) for line_id in range(100)
    ]


def _generate_page(rng, page_id):
    def generate_record():
        fields = {
            "period": _biased_choice(
                rng, [day.isoformat() for day in PRICE_DATES[-7:]], BAD_PERIODS
            ),
            "value": _biased_choice(rng, [*NUMBERS, 71.25, -3], BAD_NUMBERS),
            "series-description": rng.choice(['a "value": 5, b', "é\n", None]),
            "units": "USD",
            "Value": "9",
        }
        sampled_fields = dict(
            rng.sample(list(fields.items()), rng.choice([4, 5, 5, 5]))
        )
        return _biased_choice(rng, [sampled_fields], [fields] * 9 + [None, 5])

    total = rng.choice(["3", 4, "007", "-1", "1.0", "9" * 19, None])
    response = {
        "total": total,
        "data": [generate_record() for _ in range(rng.randrange(7))],
    }
    run_date = rng.choice(RUN_DATES[1:])
    return {
        "page_id": page_id,
        "run_date": run_date,
        "fetched_at": datetime.combine(run_date, time())
        + timedelta(hours=rng.choice([2, 2, 3, 50])),
        "series_code": _biased_choice(rng, SERIES, ["NEW", "RARE"]),
        "page_offset": 0,
        "body": _biased_choice(
            rng,
            [json.dumps({"response": response}, indent=rng.choice([None, 1]))],
            BAD_BODIES,
        ),
    }


def _period(rng):
    end = rng.choice([*HISTORY_DATES, *HISTORY_DATES, None, *[OPEN_END] * 5])
    is_open = end in (None, OPEN_END)
    start = rng.choice(HISTORY_DATES)
    is_current = _biased_choice(rng, [is_open], [not is_open])
    return {"effective_from": start, "effective_to": end, "is_current": is_current}


def _generate_operator_version(rng, surrogate_key):
    operator = rng.choice([code for code in COMPANIES + ["X", "Y"] if code is not None])
    return {
        "operator_sk": surrogate_key,
        "operator_code": operator,
        "licensee_code": _random_licensee(rng, operator),
        **_period(rng),
    }


def _generate_well_version(rng, surrogate_key):
    well_id = _biased_choice(rng, WELL_IDS[3:], ["W0", "GONE", ""])
    attributes = {
        "well_total_depth": rng.choice(DEPTH_VALUES),
        **_random_well_state(rng, well_id),
    }
    return {"well_sk": surrogate_key, "well_id": well_id, **attributes, **_period(rng)}


def _generate_prices(rng):
    series_dates = [
        (series, day)
        for series in [*SERIES[1:], "OLD"]
        for day in PRICE_DATES[:-2]
        if rng.random() < 0.8
    ]
    prices = [
        Decimal(text) for text in ["-3.00", "0.00", "1.00", "1.00", "7.50", "71.25"]
    ]
    return [
        (
            key,
            series,
            day,
            Decimal("0.10") if series == "FLAT" else rng.choice(prices),
            rng.choice(["stored", None]),
        )
        for key, (series, day) in enumerate(series_dates, 1)
    ]


def _generate_snapshot_row(rng, snapshot_date, surrogate_key):
    well_id = _biased_choice(rng, WELL_IDS, ["W0", ""])
    row = {
        **_random_well_state(rng, well_id),
        "licence_status": rng.choice(STATUSES),
        "well_total_depth": rng.choice(DEPTH_VALUES),
    }
    if well_id in WELL_IDS[:8]:
        row["operator_code"] = f"ONLY_ON_{snapshot_date}_{rng.randrange(2)}"
    return {
        **row,
        "snapshot_sk": surrogate_key,
        "snapshot_date": snapshot_date,
        "well_id": well_id,
    }

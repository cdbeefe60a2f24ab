"""Synthetic tables that cover the edge cases the schemas allow.

Keys are skewed: one team, pair, league, player, user, model and search each account for about a
third of their table. The data includes non-midnight timestamps, ties, nulls, duplicates, 64-bit ids
and deliberately malformed CSV lines.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from tests.support import write_tables
from touchline.columns import (
    CORE_MATCH_COLUMNS,
    ODDS_COLUMNS,
    PLAYER_POSITION_COLUMNS,
    PLAYER_SLOT_COLUMNS,
    RATING_COLUMNS,
    TACTIC_COLUMNS,
)
from touchline.functions.outcomes import PROBABILITY_COLUMNS

Rows = list[dict[str, Any]]

LARGE_ID = 2**62 + 1
TEAM_IDS = [-3, 0, 5, 6, 7, 8, LARGE_ID, LARGE_ID + 1]
PLAYER_IDS = [9999, *range(1, 40), LARGE_ID, LARGE_ID + 1]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "None",
    " outer ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "\n",
    "dos\r\nline",
    "mac\rline",
    "ends\r",
    "#note",
    "tab\t",
    "nul\0in",
    "\0",
    "\ufeffmark\u2028\x85",
    "Zoë 😀",
]
CSV_HEADER = "id,player_api_id,player_name,birthday,height,weight"
ID_FIELDS = [
    "1",
    "007",
    "12.0",
    '"5"',
    "9" * 18,
    "9" * 19,
    "1.5",
    "-4",
    " 3",
    "",
    "NA",
    "٣",
    "4\n",
]
NAME_FIELDS = [
    "Al",
    '"A, B"',
    '"A ""B"""',
    '""',
    '"NA"',
    "na",
    " x ",
    'A"B',
    '"A"B',
    '"A',
    '"\n"',
]
DATE_FIELDS = [
    "1990-02-28",
    "1992-02-29 23:59:59",
    "2017-10-15 00:30:00",
    "NaN",
    "1990-02-30",
    "1990-2-3",
    "1990-01-01 24:00:00",
    "1990-01-01 10:00:60",
    "1990-01-01T10:00:00",
    "0000-01-01",
]
NUMBER_FIELDS = [
    "170",
    "170.18",
    '"80"',
    "",
    "1.",
    ".5",
    "-1",
    "1e3",
    "170cm",
    '"1,5"',
    "nan",
]


class _EdgeCaseRowFactory:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, choices: list) -> Any:
        """Return the first choice with probability 1/3, otherwise a uniformly random one."""
        return (
            choices[0] if self.random.random() < 1 / 3 else self.random.choice(choices)
        )

    def maybe(self, value: Any, null_rate: float = 0.2) -> Any:
        return None if self.random.random() < null_rate else value

    def time(self, year: int | None = None) -> datetime:
        start = datetime(year or self.random.randint(2007, 2016), 6, 30)
        days = self.random.choice([0, 1, 1, 40, 107, 108, 185, 186, 250, 330, 365, 366])
        return start + timedelta(
            days, hours=self.pick([0, 0, 12, 23]), seconds=self.pick([0, 0.5])
        )

    def with_repeats(self, rows: Rows) -> Rows:
        with_duplicates = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 2)
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def match(self, index: int) -> dict[str, Any]:
        year = self.random.randint(2007, 2016)
        row = {
            "id": LARGE_ID - index if index > 450 else index * 7 - 20,
            "country_id": self.pick([1, 2, 3]),
            "league_id": self.pick([1, 2, 3, 4]),
            "season": self.maybe(f"{year}/{year + 1}", 0.04)
            or self.pick(["2012", "2012/2013 "]),
            "stage": self.random.randint(0, 9),
            "match_date": self.time(year),
            "match_api_id": LARGE_ID + 1000 - index,
            "home_team_api_id": self.pick(TEAM_IDS),
            "away_team_api_id": self.pick(TEAM_IDS[::-1]),
            "home_team_goal": self.maybe(self.random.randint(0, 3), 0.02),
            "away_team_goal": self.maybe(self.random.randint(0, 2), 0.02),
            "goal": self.random.choice(EDGE_CASE_TEXTS),
            "possession": self.random.choice(EDGE_CASE_TEXTS),
        }
        if self.random.random() < 0.03:
            row.update(home_team_goal=None, away_team_goal=None)
        if self.random.random() < 0.9:
            slots = self.pick(
                [
                    PLAYER_SLOT_COLUMNS,
                    PLAYER_SLOT_COLUMNS,
                    PLAYER_SLOT_COLUMNS[:11],
                    PLAYER_SLOT_COLUMNS[-1:],
                ]
            )
            row.update({slot: self.maybe(self.pick(PLAYER_IDS)) for slot in slots})
            row.update(
                {
                    column: self.maybe(self.random.randint(1, 9) / 2)
                    for column in PLAYER_POSITION_COLUMNS
                }
            )
        if (row["league_id"], year) != (1, 2010):
            odds_columns = (column for column in ODDS_COLUMNS if column != "vcd")
            row.update(
                {
                    column: self.maybe(self.random.randint(0, 12) * 0.35)
                    for column in odds_columns
                }
            )
        return row

    def snapshots(
        self,
        count: int,
        key_column: str,
        entity_ids: list,
        value_columns: tuple[str, ...],
    ) -> Rows:
        return [
            {
                "id": index,
                key_column: self.pick(entity_ids),
                "attr_date": self.time(),
                "work_rate": self.random.choice(EDGE_CASE_TEXTS),
                **{
                    name: self.maybe(float(self.random.randint(20, 80)), 0.5)
                    for name in value_columns
                },
                value_columns[0]: self.maybe(float(self.random.randint(20, 80)), 0.9),
            }
            for index in range(count)
        ]

    def update(self, index: int, matches: Rows) -> dict[str, Any]:
        existing_match = self.pick(matches)
        new_match = self.match(600 + index // 2)
        column_sets = [
            ["home_team_goal"],
            ["match_date"],
            ["away_team_api_id"],
            [],
            CORE_MATCH_COLUMNS,
        ]
        changed_columns = self.pick(column_sets)
        core_values = {
            name: (new_match if name in changed_columns else existing_match)[name]
            for name in CORE_MATCH_COLUMNS
        }
        return {"update_id": index, "changed_at": self.time(2016), **core_values}

    def line(self) -> str:
        fields = [
            ID_FIELDS,
            ID_FIELDS,
            NAME_FIELDS,
            DATE_FIELDS,
            NUMBER_FIELDS,
            NUMBER_FIELDS,
        ]
        fuzzed_index = self.random.randrange(len(fields))
        line = ",".join(
            self.random.choice(values if index == fuzzed_index else values[:4])
            for index, values in enumerate(fields)
        )
        return self.random.choice(
            [line] * 12 + ["", " ", CSV_HEADER, line + ",", line[:9]]
        )

    def lines(self) -> Rows:
        long_name = '"' + 'x""' * 30_000 + '"'
        files = {
            "mixed.csv": [CSV_HEADER, *(self.line() for _ in range(400))],
            "long.csv": [
                CSV_HEADER,
                f"1,2,{long_name},,NA,-1",
                f"1,2,{long_name},,NA,1",
            ],
            "only_header.csv": ['"a,""b",NA,'],
            "bad_header.csv": ['a"b,c', "1,2"],
            "blank_header.csv": ["", "1"],
            "one_column.csv": ["n", "", "-5", "9" * 19, "1,2"],
        }
        numbered_lines = [
            (name, *line)
            for name, texts in files.items()
            for line in enumerate(texts, 1)
        ]
        numbered_lines += [("twice.csv", 1, "a,7"), ("twice.csv", 2, "1,2")] * 2
        return [
            {
                "line_id": line_id,
                "file_name": name,
                "line_no": line_no,
                "line_text": text,
            }
            for line_id, (name, line_no, text) in enumerate(numbered_lines)
        ]

    def forecast(self, index: int, matches: Rows) -> dict[str, Any]:
        model = (
            "lone"
            if index == 1
            else self.pick(["forest", "Forest", "ñandú", "", "no draws"])
        )
        probabilities = [
            0.0,
            1.0,
            1.2,
            0.25,
            0.5,
            self.random.random(),
            self.random.random(),
        ]
        return {
            "forecast_id": index,
            "model_name": model,
            "match_api_id": self.maybe(self.pick(matches)["match_api_id"], 0.05) or 1,
            "scored_at": self.time(),
            "pick": self.pick(
                [2, 0] if model == "no draws" else [2, 1, 0, 1, 0, 3, -1, None]
            ),
            **{
                name: self.maybe(self.pick(probabilities), 0.05)
                for name in PROBABILITY_COLUMNS
            },
        }

    def trial(self, index: int) -> dict[str, Any]:
        return {
            "trial_id": index,
            "search_id": self.pick([1, 2]),
            "model_name": self.pick(["forest", "a/b=c", "", "007"]),
            "config_no": self.random.randint(1, 12),
            "fold": self.random.randint(1, 4),
            "params": f'{{"depth": null, "try": {index}, "note": "é\\n"}}\n',
            "score": self.maybe(self.pick([0.5, 0.5000005, 0.4, 0.6, 0.1234565]), 0.08),
        }

    def event(self, index: int) -> dict[str, Any]:
        special_values = [None, float("nan"), float("inf"), float("-inf")]
        return {
            "event_id": index // 2,
            "ts": self.maybe(self.time(2016), 0.05),
            "user_id": self.maybe(self.pick([1, 2, 3, 4, 5]), 0.05),
            "value": self.maybe(self.random.randint(1, 9) / 4, 0.06)
            or self.pick(special_values),
        }


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all twelve tables to ``output_dir`` and return its path."""
    factory = _EdgeCaseRowFactory(seed)
    matches = [factory.match(index) for index in range(500)]
    players = [
        {
            "id": index,
            "player_api_id": player_id,
            "player_name": EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)],
            "birthday": factory.maybe(
                factory.time(factory.pick([1990, 2006, 2011, 2090]))
            ),
            "height": factory.maybe(2.54 * factory.random.randint(65, 78)),
            "weight": factory.maybe(float(factory.random.randint(140, 200))),
        }
        for index, player_id in enumerate(PLAYER_IDS[:-1])
    ]
    return write_tables(
        output_dir,
        countries=[{"id": 1, "country_name": " A, b "}, {"id": 2}],
        leagues=[
            {"id": 1, "country_id": 1},
            {"id": 2, "country_id": 9, "league_name": "x"},
            {"id": 3},
        ],
        teams=[
            {"id": index, "team_api_id": team_id}
            for index, team_id in enumerate(TEAM_IDS[:-2])
        ],
        team_attributes=factory.snapshots(
            150, "team_api_id", TEAM_IDS[1:], TACTIC_COLUMNS
        ),
        players=players,
        player_attributes=factory.snapshots(
            600, "player_api_id", PLAYER_IDS[:30] + [LARGE_ID + 1], RATING_COLUMNS
        ),
        league_matches=matches,
        match_updates=factory.with_repeats(
            [factory.update(index, matches) for index in range(40)]
        ),
        player_lines=factory.lines(),
        forecasts=factory.with_repeats(
            [factory.forecast(index, matches) for index in range(900)]
        ),
        search_trials=[factory.trial(index) for index in range(1200)],
        events=factory.with_repeats([factory.event(index) for index in range(400)]),
    )

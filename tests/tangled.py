"""Generate a small random dataset in which nearly every row has a key collision.

All data is synthetic, including the deliberately corrupted text. Names come from a small
vocabulary and codes from a small range, so ties, duplicates, conflicting fixes and ambiguous keys
are common, and every nullable column contains some nulls.
"""

from datetime import date, timedelta
from random import Random

from tests.building import adjacency_row, fips, timestamp_at_hour

STATES = {"AA": range(1, 6), "BB": range(6, 9)}
STEMS = [
    "ABEL",
    "BROOK",
    "CEDARVALE",
    "FAIRMOUNT HILL",
    "WEST END",
    "MC ABEL",
    "ABEL BROOK",
    "ELM",
]
PREFIXES = ["", "", "", "", "SAINT ", "ST ", "MOUNT ", "MT "]
SUFFIXES = (
    [""] * 7 + [" TWP", " TOWNSHIP"] * 2 + [" BORO", " BOROUGH", " HGTS", " HEIGHTS"]
)
EDGE_CASE_NAMES = [
    "",
    " ",
    " ABEL",
    "ABEL ",
    "WESAINT END",
    "ABEL BORO TWP",
    "TWP",
    " TWP",
    "CEDARV",
]
COUNTY_NAMES = [
    "St. Abel's",
    "Brook",
    "Mount Elm",
    "Fen",
    "Fen",
    "Brook",
    "Glen",
    "Heath",
]
CODES = ["0001", "0002", "0003", "10000", "L0001", "L0002", "L0007", "L10000", "T0001"]
EDGE_CASE_CODES = [
    "L",
    "Lx",
    "L007",
    "L" + "9" * 19,
    "12",
    "0001\n",
    "",
    "Not Found",
    "١٢٣٤",
]
NOTES = [
    "",
    'spelling variant of ABEL | checked, "twice"\r\nby hand ',
    "inherited from BROOK",
    "remark | inherited from FEN | DOT match (loose): Abel",
    "added from DOT file: ABEL",
    "added from DOT file (loose): ABEL | split: distinct town sharing DOT 0001",
    " added from DOT file: ABEL | variant match -> FEN",
    "minted: real community, not in DOT",
    "DOT match: ELM | | see above",
]


class RandomDataGenerator(Random):
    def sometimes(self, default, *alternatives, rate=0.06):
        """Return None or one of `alternatives` with probability `rate`, otherwise `default`."""
        return self.choice([None, *alternatives]) if self.random() < rate else default

    def name(self) -> str:
        name = self.choice(PREFIXES) + self.choice(STEMS) + self.choice(SUFFIXES)
        drop_index = self.randrange(len(name))
        misspellings = [
            name.replace(" ", "", 1),
            name[:drop_index] + name[drop_index + 1 :],
            name[:-2],
        ]
        return self.choice(
            [name] * 8 + [self.choice(misspellings), self.choice(EDGE_CASE_NAMES)]
        )

    def typed(self, name: str) -> str | None:
        noisy_variants = [
            f" {name}  ",
            f"12 {name}",
            f"{name},\t",
            name.replace(" ", " - "),
            f"{name}ß é",
        ]
        oversized_text = f"{name} " * 150
        return self.sometimes(
            self.choice([name, name.title()]), *noisy_variants, oversized_text, rate=0.3
        )

    def code(self, name: str) -> str:
        default_code = CODES[
            sum(stem in name for stem in STEMS[: len(name) % 2 + 4]) * 2 % len(CODES)
        ]
        return self.choice(
            [default_code] * 6
            + self.choices(CODES, k=5)
            + [self.choice(EDGE_CASE_CODES)]
        )

    def place(self) -> dict:
        state = self.choice(["AA", "AA", "BB"])
        county = self.choice(STATES[state])
        name = self.name()
        county_name = COUNTY_NAMES[county - 1]
        return {
            "stateabbr": state,
            "countyfipscode": fips(county),
            "citynamenorm": name,
            "cityname": self.choice([name, name.title()]),
            "county": self.choice(
                [county_name, county_name.upper().replace("ST.", "SAINT") + " "]
            ),
            "citycode": self.sometimes(self.code(name), rate=0.5),
            "citydisplayname": self.sometimes(
                f"{name.title()} ({county_name}, {state})", "Weiß é"
            ),
            "notes": self.sometimes(None, *NOTES, rate=0.5),
            "countycitycode": self.sometimes(None, "000010001"),
            "crosscountyflag": self.choice(["1", "2", "5", "05", "", None]),
        }

    def minted_code(self) -> str:
        return f"L{self.randrange(10, 90):04d}"

    def minted_place(self) -> dict:
        name = self.choice(STEMS) + self.choice(["", " TWP", " TOWNSHIP"])
        return self.place() | {"citynamenorm": name, "citycode": self.minted_code()}

    def recoded(self, place: dict) -> dict:
        return place | {"citycode": self.choice([None, self.minted_code(), *CODES[:4]])}

    def delivered(self) -> dict:
        place = self.place()
        county_fips = place["countyfipscode"]
        return place | {
            "stateabbr": self.sometimes(place["stateabbr"], "aa", "AA\n", "stateabbr"),
            "countyfipscode": self.sometimes(
                county_fips, "", county_fips[1:], f"{county_fips}.0", rate=0.15
            ),
            "county": self.sometimes(place["county"], "Nowhere"),
            "cityname": self.typed(place["citynamenorm"]),
        }

    def subdivision(self) -> dict:
        base_name = (
            self.choice(["", "", "", "Mount ", "St. ", "Saint "])
            + self.choice(STEMS).title()
        )
        kind = self.choice(
            ["township"] * 5 + ["borough", "borough", "city", "Town", "district"]
        )
        name = self.sometimes(
            f"{base_name} {kind}", kind, f" {base_name}-Weiß  {kind} ", rate=0.1
        )
        vintage = self.sometimes("2024", "2020", rate=0.3)
        return self.delivered() | {"municipalityname": name, "sourcevintage": vintage}

    def listing(self, listing_id: int, lookup: list[dict]) -> dict:
        place = self.choice([lookup[0], self.choice(lookup), self.place()])
        return {
            "listingid": listing_id,
            "stateorprovince": self.sometimes(place["stateabbr"], "aa", ""),
            "countyfipscode": self.sometimes(place["countyfipscode"], "1", fips(6)),
            "county": self.sometimes(place["county"]),
            "postalcity": self.typed(place["citynamenorm"]),
            "propertytype": self.sometimes("Residential", "residential", rate=0.03),
            "isdeleted": self.sometimes(False, True),
            "oeyn": self.sometimes(False, True),
            "listingsourcebusinesspartner": self.sometimes("MAIN", "CVR", "cvr", ""),
            "serviceareayn": self.sometimes(True, False, rate=0.03),
            "listprice": self.sometimes(
                self.randrange(1, 30) * 1001, 0, -5, 999_999_999, rate=0.2
            ),
            "listdate": self.sometimes(
                date(2026, 1, 1) + timedelta(self.randrange(70))
            ),
            "modifiedat": self.sometimes(timestamp_at_hour(self.randrange(4) * 12)),
        }

    def update(self, update_id: int, lookup: list[dict]) -> dict:
        modified_hour = self.randrange(6) * 12
        return self.listing(self.choice([7, self.randrange(-40, 150)]), lookup) | {
            "updateid": update_id,
            "modifiedat": timestamp_at_hour(modified_hour),
            "receivedat": timestamp_at_hour(
                modified_hour + self.choice([0, 1, 24, 24.0001, 900])
            ),
        }

    def ruling(self) -> dict:
        return self.place() | {
            "ruling": self.choice(
                ["mint", "mint", "alias", "alias", "alias", "not_a_place"]
            ),
            "targetname": self.sometimes(self.name()),
            "decidedon": self.sometimes(date(2026, self.randrange(3, 7), 1), rate=0.2),
        }

    def fix(self, fix_id: int, lookup: list[dict]) -> dict:
        place = self.choice(lookup)
        return {
            "fixid": fix_id,
            "kind": self.choice(
                ["reject", "township", "township", "recode", "homonym", "unknown"]
            ),
            "stateabbr": place["stateabbr"],
            "countyfipscode": self.sometimes(place["countyfipscode"]),
            "citynamenorm": self.sometimes(place["citynamenorm"], rate=0.2),
            "oldcode": self.sometimes(place["citycode"], *CODES, rate=0.3),
            "newcode": self.sometimes(self.choice(["L9001", "L9002", "L0007", "0003"])),
            "citydisplayname": self.sometimes(f"Label {fix_id}", rate=0.3),
        }

    def pick(self, pick_id: int) -> dict:
        place = self.delivered()
        typed_text = self.typed(place["citynamenorm"][: self.randrange(8)])
        return place | {
            "pickid": pick_id,
            "pickedat": timestamp_at_hour(pick_id),
            "typedtext": typed_text,
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))


def generate_random_tables(seed: int, num_places: int = 300) -> dict[str, list[dict]]:
    generator = RandomDataGenerator(seed)
    lookup = [generator.place() for _ in range(num_places)]
    lookup[0] |= {"citynamenorm": "HOTSPOT", "citycode": "0001"}
    lookup += [generator.minted_place() for _ in range(num_places // 3)]
    counties = [
        (state, county) for state, county_ids in STATES.items() for county in county_ids
    ]
    tables_allowing_duplicates = {
        "place_lookup": lookup,
        "lookup_snapshots": [
            generator.choice([place] * 5 + [generator.recoded(place)])
            | {"snapshotdate": date(2026, month, 9)}
            for month, fraction in {1: 0.03, 2: 0.8, 4: 0.8, 5: 0.8}.items()
            for place in [*lookup, generator.place(), generator.place()]
            if generator.random() < fraction
        ],
        "research_places": [generator.delivered() for _ in range(num_places)]
        + lookup[::2],
        "dot_places": [generator.delivered() for _ in range(num_places // 2)]
        + [
            generator.recoded(place)
            for place in generator.sample(lookup, num_places // 3)
        ],
        "census_subdivisions": [generator.subdivision() for _ in range(num_places)],
        "name_rulings": [generator.ruling() for _ in range(num_places)],
        "listing_updates": [
            generator.update(update_id, lookup) for update_id in range(2 * num_places)
        ],
        "dropdown_picks": [generator.pick(pick_id) for pick_id in range(30)],
        "county_adjacency": [
            adjacency_row(*generator.choices(range(1, 8), k=2)) for _ in range(7)
        ],
    }
    return {
        table: generator.with_repeats(rows)
        for table, rows in tables_allowing_duplicates.items()
    } | {
        "listings": [
            generator.listing(listing_id, lookup)
            for listing_id in range(5 * num_places)
        ],
        "manual_fixes": [
            generator.fix(fix_id, lookup)
            for fix_id in generator.sample(range(999), 150)
        ],
        "counties": [
            {
                "countyfipscode": fips(county),
                "stateabbr": state,
                "county": COUNTY_NAMES[county - 1],
            }
            for state, county in counties
        ],
    }

"""Small tables of edge cases: nulls, NaN, infinities, ties, duplicates and unusual text.

All data, including the malformed JSON, is synthetic.
"""

import json
from datetime import datetime, timedelta
from math import inf, nan
from random import Random

# The last two keys sort differently by code point than by UTF-16 code unit.
TRACKS = [*(f"t{i}" for i in range(36)), "T1", "t1 ", "", "a1", "～", "\U0001f3b5"]
ARTISTS = ["a0", "a0", "a0", "a1", "a2", "a3", "A1", "", "t1", None]
ALBUMS = [*(f"b{i}" for i in range(8)), "a1", None]
WORDS = [
    "love",
    "love",
    "love",
    "Night",
    "night",
    "sky",
    "Café",
    "Café",
    "ночь",
    "ソラ",
    "7",
    "don't",
    "a_b",
]
SEPARATORS = [" ", " ", " ", "\t", "\n", " ", " - ", '" ', "\\", " "]
WEIGHTS = [1.0, 1.0, 2.0, 3.0, 5.0, 40.0, 0.5, 900.0, 0.0, -1.0, None, nan, inf]
POPULARITIES = [
    *(float(value) for value in range(5, 100, 7)),
    0.0,
    0.0,
    None,
    None,
    1e-200,
]
START = datetime(2024, 3, 1, 22)


class _RowGenerator(Random):
    def text(self) -> str | None:
        if self.random() < 0.12:
            return self.choice([None, "", "♥ ?!"])
        length = 120 if self.random() < 0.02 else self.randint(1, 4)
        words = [
            self.choice(WORDS) if self.random() < 0.75 else f"w{self.randrange(30)}"
            for _ in range(length)
        ]
        return self.choice(SEPARATORS).join(words)

    def attributes(self, artists=ARTISTS) -> dict:
        return {
            "name": self.text(),
            "artists": self.choice(artists),
            "name_artist": self.text(),
            "albums": self.choice(ALBUMS),
            "name_album": self.text(),
            "popularity": self.choice([*POPULARITIES, nan, inf]),
            "popularity_artist": self.choice([*POPULARITIES, 1e-200, 1e-200]),
            "popularity_album": self.choice([*POPULARITIES, 1e-200, 1e-200]),
        }

    def edge(self, keys: list) -> dict:
        endpoints = self.choice([*keys, None]), self.choice(
            [*keys, *keys[:1] * 8, "nowhere", "new0", None]
        )
        return {
            "id": endpoints[0],
            "id_2": endpoints[1],
            "pl_count": self.choice(WEIGHTS),
        }

    def rank(self) -> float | None:
        return self.choice([0.0, None, nan, -0.5, *[self.random()] * 9])

    def time(self) -> datetime:
        return START + timedelta(hours=self.randrange(0, 72, 9))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def numbered(self, rows: list[dict]) -> list[dict]:
        return [
            {**row, "seq": 3 * i - 5} for i, row in enumerate(self.with_repeats(rows))
        ]

    def hit(self, word: str | None) -> dict:
        point = self.choice(
            [
                0.0,
                nan,
                None,
                1.0,
                1.0,
                2.0,
                3.0,
                4.0,
                5.0,
                -2.0,
                *(10 ** self.uniform(-9, 5),) * 8,
            ]
        )
        encoded_ids = {
            name: self.choice([None, *range(9)])
            for name in ("id_ind", "artists_ind", "albums_ind")
        }
        source = {
            "id": self.choice(TRACKS),
            **self.attributes(),
            **encoded_ids,
            "page_rank_tracks": 0.1,
            "point": point,
        }
        return {
            "word": word,
            "_id": self.choice([*TRACKS, "retired", None]),
            "_score": self.choice(
                [1.0, 2.5, 2.5, None, nan, *(self.uniform(0, 9),) * 12]
            ),
            "_source": None if self.random() < 0.04 else source,
        }

    def export_bodies(self) -> list[str | None]:
        def make_record() -> dict:
            row = {**self.edge(TRACKS[:6]), **self.attributes(), "extra": {"id": 1}}
            fields = [
                (name, "n/a" if value in (inf, nan) else value)
                for name, value in row.items()
            ]
            return dict(self.sample(fields, len(fields) - 1))

        valid_bodies = [
            json.dumps(
                [make_record() for _ in range(size)],
                ensure_ascii=size % 2 == 0,
                indent=self.choice([None, 2]),
            )
            for size in (0, 1, 2, 3, 5, 8, 13)
        ]
        invalid_bodies = [
            None,
            "",
            valid_bodies[3][:-1],
            valid_bodies[4][:40],
            '{"id": "t1"}',
            "[1]",
            '[{"id": "t1"}, null]',
            "[{}] []",
            "null",
        ]
        return self.with_repeats(
            [
                *valid_bodies,
                '[{}, {"id": 7, "pl_count": "7", "name": ["x"]}]',
                *invalid_bodies,
            ]
        )


def _model() -> list[dict]:
    columns = (
        "tree",
        "node",
        "feature",
        "threshold",
        "left_node",
        "right_node",
        "node_value",
        "weight",
    )
    nodes = [
        (2, 7, "artists_ind", 2.0, 0, 3, 99.0, 1.0),
        (2, 0, "id_ind", -1.0, 1, 2, 99.0, 1.0),
        (2, 1, "leaf", 0.0, -1, -1, 3.0, 1.0),
        (2, 2, "leaf", 0.0, -1, -1, 4.0, 1.0),
        (2, 3, "leaf", 0.0, -1, -1, 6.0, 1.0),
        (5, 0, "leaf", 0.0, -1, -1, 2.0, 0.25),
        (11, 4, "point", 2.0, 9, 8, 99.0, 0.5),
        (11, 9, "leaf", 0.0, -1, -1, -1.0, 0.5),
        (11, 8, "leaf", 0.0, -1, -1, 3.0, 0.5),
    ]
    return [dict(zip(columns, node)) for node in nodes]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    base_attributes = {track: generator.attributes() for track in [*TRACKS, None]}

    def make_track_row(edge: dict, change_probability: float, artists=ARTISTS) -> dict:
        new_attributes = generator.attributes(artists)
        overrides = (
            dict(generator.sample(sorted(new_attributes.items()), 2))
            if generator.random() < change_probability
            else {}
        )
        return {**edge, **base_attributes.get(edge["id"], new_attributes), **overrides}

    def make_named_edges(keys: list, count: int) -> list[dict]:
        return generator.numbered(
            [{**generator.edge(keys), "name": generator.text()} for _ in range(count)]
        )

    dangling_edges = [
        {
            "id": "lonely",
            "id_2": "nowhere",
            "pl_count": 1.0,
            "name": "Lonely",
            "artists": "hermit",
        }
    ]
    isolated_component = [
        {"id": "i1", "id_2": "i2", "pl_count": 4.0, "artists": "a3"},
        {"id": "i2", "id_2": "i1", "pl_count": 6.0},
    ]
    updated_keys = [*TRACKS[:8], "new0", "new1", "\U0001f3b6"]
    updates = [
        {
            "update_id": update_id,
            "changed_at": generator.time(),
            **make_track_row(generator.edge(updated_keys), 0.6, [*ARTISTS, "a9"]),
        }
        for update_id in range(70)
    ]
    entries = [
        {
            "playlist_id": playlist_id,
            "slot": slot,
            "track_id": generator.choice([*TRACKS, *TRACKS[:1] * 6, "unlisted", None]),
            "added_at": generator.choice([generator.time(), None]),
        }
        for playlist_id, length in enumerate([1, 1, 2, 2, 3, 5, 8, 30], start=-1)
        for slot in range(length)
    ]
    texts = [*(generator.text() for _ in range(30)), "unheard of", None]
    requests = [
        {
            "request_id": request_id,
            "requested_at": generator.time(),
            "keywords": generator.choice(texts),
            "artist": generator.choice(
                [*ARTISTS, "hermit", "hermit", "nobody", *[None] * 9]
            ),
        }
        for request_id in range(110)
    ]
    ranks = [
        {"entity": entity, "id": generator.choice(keys), "rank_value": generator.rank()}
        for entity, keys in (
            ("tracks", [*TRACKS, "retired"]),
            ("artists", ARTISTS),
            ("albums", ALBUMS),
        )
        for _ in range(len(keys) + 4)
    ]
    words = dict.fromkeys([*texts[:24], "", None])
    return {
        "tracks": generator.numbered(
            [make_track_row(generator.edge(TRACKS), 0.08) for _ in range(220)]
            + dangling_edges
            + isolated_component
        ),
        "artists": make_named_edges(ARTISTS[:6], 25),
        "albums": make_named_edges(ALBUMS[:6], 25),
        "export_files": [
            {
                "file_id": 2 * i,
                "entity": generator.choice(["tracks", "artists", "albums"]),
                "body": body,
            }
            for i, body in enumerate(generator.export_bodies())
        ],
        "track_updates": generator.with_repeats(updates),
        "playlist_entries": generator.with_repeats(
            [*entries, {"playlist_id": 99, "slot": 0, "track_id": "lonely"}]
        ),
        "search_requests": generator.with_repeats(requests),
        "saved_ranks": generator.with_repeats(ranks),
        "saved_hits": generator.numbered(
            [
                generator.hit(word)
                for word in words
                for _ in range(generator.randint(1, 24))
            ]
        ),
        "saved_model": _model(),
    }

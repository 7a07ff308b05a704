"""Tests for the end-to-end pipeline, recovery after interruption, and the CLI."""

import json

import numpy as np
import pytest
from pytest import approx
from tunerank import cli
from tunerank.schemas import TRACK_EDGE
from tunerank.sources.tables import read_table

# Fields: name, artists, name_artist, albums, name_album and the three popularity scores.
ATTRIBUTES = {
    "t1": ("Blue Sky", "a1", "Night Owls", "b1", "Blue", 50, 80, 60),
    "t2": ("Blue Blue Night", "a1", "Night Owls", "b1", "Blue", 0, 80, 60),
    "t3": ("Red Sky", "a2", "Sky", "b2", "Red Dawn", 20, 40, None),
    "t4": ("Café Noir", "a3", "Solo", "b3", "Dawn", None, None, None),
}
TRACK_EDGES = [
    ("t1", "t2", 3),
    ("t1", "t3", 1),
    ("t2", "t1", 5),
    ("t3", "t3", 2),
    ("t3", "t9", 7),
    ("t4", "t9", 4),
]
EDGE_LISTS = {
    "tracks": [(*edge, *ATTRIBUTES[edge[0]]) for edge in TRACK_EDGES],
    "artists": [
        ("a1", "a2", 4, "Night Owls"),
        ("a2", "a1", 4, "Sky"),
        ("a4", "a1", 1, "Nobody"),
    ],
    "albums": [
        ("b1", "b2", 2, "Blue"),
        ("b2", "b3", 1, "Red Dawn"),
        ("b3", "b2", 1, "Dawn"),
    ],
}


def write_json_inputs(input_dir, **extra_inputs) -> None:
    edge_lists = {
        entity: [dict(zip(TRACK_EDGE.names, row)) for row in rows]
        for entity, rows in EDGE_LISTS.items()
    }
    for name, content in {**edge_lists, **extra_inputs}.items():
        (input_dir / f"{name}.json").write_text(json.dumps(content))


def test_cli_lists_jobs_and_rejects_unknown_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)
    with pytest.raises(SystemExit):
        cli.main(["rank_all_entities", "--help"])
    assert "teleport=0.15" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["node_degrees", "in", "out", "teleport=0.2"])
    assert "no option teleport" in capsys.readouterr().err

"""Fields read from a whole batch of lines equal those that the token pattern finds line by line.

All lines are made up for the tests, some of them deliberately broken.
"""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from firesieve.functions import tokens

NAMES = ("src", "dst", "seq", "device_id")
PIECES = [" ", "=", '"', ",", "src", "dst", "a", "src=", 'dst="', "seq=1", ' src="x y"', " device_id=F1,", "é", "\t", "\n"]


def one_by_one(lines: list[bytes | None]) -> list[list[str | None]]:
    found = [dict(reversed(re.findall(tokens.TOKEN_PATTERN, (x or b"").decode(errors="replace")))) for x in lines]
    return [[f.get(name) or None for f in found] for name in NAMES]


def read(lines: pa.Array) -> list[list[str | None]]:
    columns = tokens.read_fields(lines, NAMES)
    for column in columns:
        column.validate(full=True)
    return [c.to_pylist() for c in columns]


@pytest.mark.parametrize("seed", range(20))
def test_batch_equals_pattern(seed):
    pick = random.Random(seed)
    lines = ["".join(pick.choices(PIECES, k=pick.randint(0, 14))).encode() for _ in range(500)] + [None, b""]
    assert read(pa.array(lines, pa.binary())) == one_by_one(lines)
    assert read(pa.array(lines, pa.binary()).slice(7)) == one_by_one(lines[7:])


@pytest.mark.parametrize("lines", [[], [None], [b""], [b"src=\xff\xfe1 dst=3", b"src=1"]])
def test_empty_and_undecodable_lines(lines):
    assert read(pa.array(lines, pa.binary())) == one_by_one(lines)


def test_ordinary_lines_are_not_read_one_by_one(monkeypatch):
    monkeypatch.setattr(tokens, "_read_each", None)
    line = b'vd="root", src=10.0.0.1 dst=10.0.0.2, msg="closed src=9 by peer" seq=7 src=8'
    assert read(pa.array([line], pa.binary())) == [["10.0.0.1"], ["10.0.0.2"], ["7"], [None]]

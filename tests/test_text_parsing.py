"""Tests of JSON Lines and numeric parsing against Python's parsers on many malformed inputs."""

import json
import math
import random
import re
from contextlib import suppress
from datetime import date
from itertools import product

import pytest
from pyspark.sql.types import StructType

from tablevet.operators.ranges import numeric_text_rejects
from tablevet.sources.json_lines import parse_json_lines
from tests.support import assert_rows

# Synthetic record that is deliberately corrupted to generate test inputs.
VALID_JSON_LINE = '{"c": "a\\"1", "d": "2024-02-29", "n": -12, "x": 1.5e2, "more": [true, {"c": null}]}'


def generate_corrupted_lines():
    yield from ('{"d": "0000-01-01"}', '{"d": "0001-01-01"}', '{},{"_line_hash": 1}')
    yield from (
        f'{{"c": "a", "_line_hash": {value}}}' for value in ("1", '"x"', "[{}]", "null")
    )
    rng = random.Random(5)
    for offset in range(len(VALID_JSON_LINE) + 1):
        yield VALID_JSON_LINE[:offset]
        yield VALID_JSON_LINE[offset:]
        for char in '{}[]",:\\ \n0.-et':
            yield VALID_JSON_LINE[:offset] + char + VALID_JSON_LINE[
                offset + rng.randrange(3) :
            ]


def reference_parse_line(line):
    with suppress(ValueError, TypeError, AttributeError):
        c, d, n, x = map(json.loads(line).get, "cdnx")
        matches_schema = (
            (c is None or type(c) is str)
            and (d is None or re.fullmatch(r"\d{4}-\d\d-\d\d", d))
            and (n is None or type(n) is int and -(2**31) <= n < 2**31)
            and (x is None or type(x) in (int, float))
        )
        if matches_schema:
            return (
                c,
                d and date.fromisoformat(d),
                n,
                None if x is None else float(x),
                "parsed",
            )
    return None, None, None, None, "malformed" if line.strip() else "blank"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_json_lines(frame, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    lines = sorted(set(generate_corrupted_lines()))
    schema = StructType.fromDDL("c string, d date, n int, x double")
    parsed_df = parse_json_lines(
        frame("body string", [(line,) for line in lines]), "body", schema
    )
    assert_rows(parsed_df, [(line, *reference_parse_line(line)) for line in lines])


def test_numeric_text(frame):
    def is_finite_number(text):
        with suppress(ValueError):
            return math.isfinite(float(text))
        return False

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("9.e- d", repeat=length)
    ]
    df = frame("text string, day int", [(text, 1) for text in texts])
    rejected_df = numeric_text_rejects(df, ["text"], "day").select("bad_value")
    assert_rows(rejected_df, [(text,) for text in texts if not is_finite_number(text)])

"""Literals under sensitive names. All credentials are made up for the tests."""

import base64
import random

import pytest

from shopseg.llm.secret_scan import SENSITIVE, literal_spans


def literals(text):
    return [text[s.start : s.end] for s in literal_spans(text)]


@pytest.mark.parametrize("name", SENSITIVE)
def test_random_keys_are_found_under_every_sensitive_name(name):
    rng = random.Random(3)
    keys = [form(rng.randbytes(n)) for n in (16, 24, 32) for form in (bytes.hex, lambda b: base64.b64encode(b).decode()) for _ in range(50)]
    missed = [key for key in keys if literals(f'my_{name} = "{key}"') != [key]]
    assert len(missed) <= 0.02 * len(keys)


def test_letters_only_count_under_strong_names():
    assert literals('db_pwd = "CorrectHorseBattery"\nexport DB_PWD=CorrectHorseBattery\n') == ["CorrectHorseBattery"] * 2
    assert literals('sort_key = "description"\ncache_key = "user_profile_1"\npwd = prompted\npassword = "${PASSWORD}"\n') == []


def test_all_parts_and_long_names_count():
    parts = [f"pa-{k:02}-Zq7" for k in range(20)]
    joined = " + ".join(f'"{part}"' for part in parts)
    assert sorted(literals(f"BASE = {joined}\ndb_password = BASE\n")) == parts
    assert sorted(literals(f"db_password = {joined}\n")) == parts
    assert literals(f'{"long_" * 30}password = "{parts[0]}"\n') == parts[:1]


def test_doubled_constants_stay_cheap():
    lines = ['a0 = "q7-Zk29fLx0"'] + [f"a{k + 1} = a{k} + a{k}" for k in range(200)] + ["password = a200"]
    assert literals("\n".join(lines)) == ["q7-Zk29fLx0"]

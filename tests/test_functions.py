"""Unit tests for column expressions, using pairs of input and expected values."""

import re
import unicodedata
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hirescope.functions import dates, json_values, labels, salary, territories, text
from tests.support import evaluate


def check(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def test_clean_text(spark):
    cases = {"  a   b\n c  ": "a b c", "a  　b": "a b", "": None, " \t": None}
    check(spark, text.clean_text("x"), cases | {None: None})


def test_normalize_text_matches_unicode_decomposition(spark):
    def reference_normalize(value):
        decomposed = unicodedata.normalize("NFD", value.lower())
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        return " ".join(re.findall("[a-z0-9]+", unaccented))

    chars = [
        chr(code_point)
        for code_point in (*range(0x20, 0x400), *range(0x1E00, 0x2070), 0x212A)
    ]
    samples = [f"a{char}b" for char in chars] + ["  C++ / Cœur d'Été ", "", "?!"]
    check(
        spark,
        text.normalize_text("x"),
        {sample: reference_normalize(sample) for sample in samples} | {None: None},
    )


def test_title_words(spark):
    cases = {"Soudeur / SOUDEUR TIG (H/F)": ["soudeur", "tig"], "F/H": [], None: None}
    check(spark, text.title_words("x"), cases)


def test_name_key(spark):
    cases = {
        "Forges Sasu-Sarlat (SAS)": "forges sarlat",
        "SA SARL Visa": "visa",
        "S.A. Tôles": "s a toles",
        "EURL": None,
        None: None,
    }
    check(spark, text.name_key("x"), cases)


def test_parse_document_requires_exactly_one_json_value(spark):
    # The malformed documents are synthetic.
    malformed = [
        '{"a":1}{"a":2}',
        '{"a":1},2',
        '{"a":1}]',
        '{"a":1} x',
        '{"a":',
        "{'a':1}",
        "",
        None,
    ]
    valid = {
        ' {"a": 1}\n': '{"a":1}',
        '{"a":1,"a":2}': '{"a":2}',
        "null": "null",
        "[]": "[]",
    }
    check(
        spark,
        F.to_json(json_values.parse_document("x")),
        valid | dict.fromkeys(malformed),
    )


@pytest.mark.parametrize(
    ("convert", "accepted", "refused"),
    [
        (json_values.as_text, {'"7"': "7", '""': ""}, ["7", "true"]),
        (json_values.as_boolean, {"true": True, "false": False}, ['"true"', "1"]),
        (
            json_values.as_spelt_boolean,
            {"true": True, '"false"': False},
            ['"True"', "0"],
        ),
        (
            json_values.as_flag,
            {
                "true": True,
                "1": True,
                '"YES"': True,
                '"on"': True,
                "0": False,
                '"Off"': False,
            },
            ["7", '"oui"', '""', '" yes"'],
        ),
        (
            json_values.as_whole_number,
            {"2": 2, "2.0": 2, "-2e1": -20},
            ['"2"', "2.5", "true"],
        ),
        (
            json_values.as_integer,
            {"2.0": 2, '"2"': 2, '"-3"': -3, "2147483647": 2147483647},
            ["2147483648", '"2147483648"', "1e400", '"deux"', "2.5", "false"],
        ),
        (
            json_values.as_number,
            {"41": 41.0, '"41.5"': 41.5},
            ['"41,5"', '"NaN"', '"4d"', "true"],
        ),
    ],
)
def test_json_conversions(spark, convert, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, "null", "[1]", "{}", None])
    check(spark, convert(F.parse_json("x")), expected)


def test_json_type(spark):
    cases = {
        '"s"': "string",
        "true": "boolean",
        '{"a":1}': "object",
        "[]": "array",
        "null": "null",
    }
    numbers = dict.fromkeys(["1", "1.5", "1e9"], "number")
    check(
        spark, json_values.json_type(F.parse_json("x")), cases | numbers | {None: None}
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris"])
def test_parse_utc_timestamp(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    valid = {
        "2026-05-10T08:00:00.000Z": datetime(2026, 5, 10, 8),
        "2026-03-29T02:30:00Z": datetime(2026, 3, 29, 2, 30),
        "2026-04-09": datetime(2026, 4, 9),
        "20260409": datetime(2026, 4, 9),
        "20260409T1015": datetime(2026, 4, 9, 10, 15),
        "2026-04-09 10:15+02": datetime(2026, 4, 9, 8, 15),
        "2026-04-09T23:30:00-0230": datetime(2026, 4, 10, 2),
        "2026-04-09T10:00:00-00:45": datetime(2026, 4, 9, 10, 45),
        "2026-04-09T10:15:30.1234569": datetime(2026, 4, 9, 10, 15, 30, 123456),
    }
    invalid = [
        *(
            "",
            "hier",
            "2026",
            "2026-04",
            "2026-W15-4",
            " 2026-04-09",
            "2026-04-09\n",
            None,
        ),
        *(
            "2026-02-30",
            "2026-04-09T24:00",
            "2026-04-09T10",
            "2026-04-09Z",
            "0000-01-01",
        ),
        "9999-12-31T23:30:00-02:00",
    ]
    check(spark, dates.parse_utc_timestamp("x"), valid | dict.fromkeys(invalid))


def test_parse_local_date_ignores_utc_offset(spark):
    cases = {"2026-04-09T23:30:00-02:00": date(2026, 4, 9), "2026-04-09T25:00": None}
    check(spark, dates.parse_local_date("x"), cases)


def test_parse_date(spark):
    invalid = dict.fromkeys(["2025-02-29", "2025-2-3", "2025-02-03T10:00", "20250203"])
    check(spark, dates.parse_date("x"), {"2024-02-29": date(2024, 2, 29)} | invalid)


def test_utc_timestamps_are_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Paris"})
    run_time = datetime(2026, 3, 29, 7, 30, 0, 250_000, timezone(timedelta(hours=5)))
    micros = F.unix_micros(dates.from_utc(dates.run_timestamp(run_time)))
    check(spark, micros, {"": int(run_time.timestamp() * 1_000_000)})


def test_extract_first_number(spark):
    cases = {
        "De 31 000 €": 31,
        "31000": 31000,
        "À convenir": None,
        "9" * 20: None,
        None: None,
    }
    check(spark, salary.extract_first_number("x"), cases)


def test_extract_api_departement(spark):
    cases = {
        "44 - Nantes - Nord": "44",
        " 2A - Ajaccio": "2A",
        " - X": "",
        "Nantes": None,
    }
    check(spark, territories.extract_api_departement(F.col("x")), cases)


def test_extract_board_departement(spark):
    cases = {
        "(97100)": "97",
        "(971)": "971",
        "(2A)": None,
        "(12) (44000)": "44",
        "(1234)": None,
    }
    check(spark, territories.extract_board_departement(F.col("x")), cases)


def test_normalize_departement(spark):
    parts = F.split("x", "/")
    official = {" 1 /": "01", "2a/": "2A", "976/": "976", "44/(20000)": "44"}
    resolved_by_postcode = {"20/(20199)": "2A", "20/(20200)": "2B", "97/(97410)": "974"}
    unknown = dict.fromkeys(
        ["20/", "20/(44000)", "97/(97800)", "96/", "0/", "/(20000)"]
    )
    normalized = territories.normalize_departement(parts[0], parts[1])
    check(spark, normalized, official | resolved_by_postcode | unknown)


def test_territory_type(spark):
    cases = {"73": "DEP", "971": "REG", "2A": "REG", None: "REG"}
    check(spark, territories.territory_type(F.col("x")), cases)
    check(spark, territories.territory_type(F.col("x"), "NAT"), {"73": "NAT"})


def test_contract_labels(spark):
    codes = {
        "Intérim": "MIS",
        "APPRENTISSAGE": "ALT",
        "CDI temps plein": None,
        None: None,
    }
    check(spark, labels.contract_code("x"), codes)
    check(
        spark,
        labels.is_work_study("x"),
        {"Alternance": True, "CDD": False, None: False},
    )


def test_sector_label(spark):
    parts = F.split("x", "/")
    cases = {
        "Forge/25/": "Forge",
        "/25/2550A": "25",
        "//2550A": "2550A",
        " /25/": " ",
        "//": "",
    }
    check(spark, labels.sector_label(parts[0], parts[1], parts[2]), cases)

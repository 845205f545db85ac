"""Tests for format-preserving pseudonymization. All numbers and addresses are synthetic or published test values."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest
from pyspark.sql.functions import array, col, expr, lit

from larder.llm import queries
from larder.llm.feistel import field, permute
from larder.llm.pseudonyms import pseudonymize
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

KEY = "made up for this test"
# Each list holds the same identifier in different formats.
VALID_IDENTIFIERS = [
    (
        "card",
        [
            "4111111111111111",
            "4111 1111 1111 1111",
            "4111-1111-1111-1111",
            "4111.1111.1111.1111",
        ],
    ),
    ("card", ["378282246310005", "3782 822463 10005"]),
    ("iban", ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]),
    (
        "iban",
        ["MT84MALT011000012345MTLCAST001S", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"],
    ),
    ("iban", ["BE68 5390 0754 7034"]),
    ("ssn", ["078-05-1120"]),
    (
        "phone",
        [
            "+1 (212) 555-0142",
            "212-555-0142",
            "(212) 555 0142",
            "+12125550142",
            "1.212.555.0142",
        ],
    ),
    ("phone", ["+44 20 7946 0958", "+442079460958"]),
    ("ip", ["192.0.2.44"]),
    ("card", ["5500 0000 0000 0004"]),
    ("email", ["ann.lee7@mail.example.com", "Ann.Lee7@Mail.Example.com"]),
]
DATE_FORMATS = {
    "1990-03-15": "%Y-%m-%d",
    "1990.03.15": "%Y.%m.%d",
    "03/15/1990": "%m/%d/%Y",
    "15-03-1990": "%d-%m-%Y",
    "15.3.1990": "%d.%m.%Y",
    "March 15, 1990": "%B %d, %Y",
    "MARCH 15 1990": "%B %d %Y",
    "15-Mar-1990": "%d-%b-%Y",
}
ORDINAL_DATES = "; ".join(
    f"{day}th of May 199{n}; MAY {day}TH, 199{n}"
    for day in range(4, 21)
    for n in range(10)
)
IPV6 = ["2001:db8::8a2e:370:7334", "2001:0DB8:0000:0000:0000:8A2E:0370:7334"]
# Identifiers next to numbers that could be mistaken for part of the identifier.
NUMERIC_CONTEXT_CASES = {
    "2024 {}": ["4111 1111 1111 1111"],
    "2023 2024 2026 {} 1225 {}-2000": ["4111 1111 1111 1111", "4111-1111-1111-1111"],
    "{} {}": ["4111 1111 1111 1111", "5500 0000 0000 0004"],
    "{} {} {} {}": [
        "4111 1111 1111 1111",
        "1990-03-15",
        "5500 0000 0000 0004",
        "3782 822463 10005",
    ],
    "{} 2024": ["BE68 5390 0754 7034"],
    "3000" + " 1000" * 20_000 + " {}": ["4111 1111 1111 1111"],
}
INVALID_IDENTIFIERS = (
    "4111111111111112, 1700000000004, GB83WEST12345698765432, 666-05-1120, 078-00-1120, 012-555-0142, +44 20, "
    "192.0.2.256, 1.2.3.4.5, 2023-02-29, 1850-01-01, 31/31/2000, a@b, version 4.0., id4111111111111111, 12345, "
    "February 30th, 1990, 31-APR-2000, 2001:db8:1, 2001::db8::1, 2024:10:30, 3000 1000 1000 1000 1000"
)
DAYS = [str(date(1900, 1, 1) + timedelta(n)) for n in [*range(0, 73_049, 97), 73_048]]
DENSE_PII_TEXT = "+1 (212) 555-0142 4111111111111111 192.0.2.44 +442079460958 192.0.2.44.\n1990-03-15T10:00 <a1@example.org>"
LONG_TEXT = " ".join(
    f"{generate_text(n, 30)} 10.0.{n % 256}.{n // 256}" for n in range(3_000)
)


@pytest.fixture(scope="module")
def replaced(spark) -> dict:
    texts = [
        *(value for _, values in VALID_IDENTIFIERS for value in values),
        *DATE_FORMATS,
        INVALID_IDENTIFIERS,
        " ".join(DAYS),
        DENSE_PII_TEXT,
        LONG_TEXT,
    ]
    texts += [
        ORDINAL_DATES,
        *IPV6,
        *(
            template.format(*values)
            for template, values in NUMERIC_CONTEXT_CASES.items()
        ),
    ]
    return {
        texts[row.doc_id]: row
        for row in pseudonymize(
            make_documents(spark, list(enumerate(texts))), KEY
        ).collect()
    }


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def strip_non_alphanumeric(text: str) -> str:
    return re.sub("[^0-9A-Za-z]", "", text)


def test_feistel_network_is_key_dependent_bijection(spark):
    fields = array(
        field(col("id") % 7, (0, 6)),
        field(expr("id div 7 + 5"), (5, 9), (10, 40)),
        field(lit(3)),
    )
    rows = (
        spark.range(7 * 36)
        .select(permute(fields, lit("a")), permute(fields, lit("b")))
        .collect()
    )
    assert sorted(output_a for output_a, _ in rows) == [
        [low, high, 3] for low in range(7) for high in range(5, 41)
    ]
    assert all(
        (output_a[1] < 10) == (index < 35) for index, (output_a, _) in enumerate(rows)
    )
    assert sum(output_a == output_b for output_a, output_b in rows) < 10


@pytest.mark.parametrize(("kind", "values"), VALID_IDENTIFIERS)
def test_pseudonym_is_consistent_across_formats(replaced, kind, values):
    for value in values:
        assert replaced[value].pii == [(kind, replaced[value].text)]
        assert replaced[value].text != value and shape(replaced[value].text) == shape(
            value
        )
    assert (
        len(
            {
                strip_non_alphanumeric(replaced[value].text).lower()[-10:]
                for value in values
            }
        )
        == 1
    )


def test_pseudonyms_are_valid_and_key_dependent(spark, replaced):
    originals = [values[0] for _, values in VALID_IDENTIFIERS]
    rows = list(enumerate([*originals, *(replaced[value].text for value in originals)]))
    other_key_rows = sorted(
        pseudonymize(make_documents(spark, rows), "another made-up key").collect()
    )
    assert [[entity.kind for entity in row.pii] for row in other_key_rows] == 2 * [
        [kind] for kind, _ in VALID_IDENTIFIERS
    ]
    assert all(
        row.text != replaced[value].text
        for row, value in zip(other_key_rows, originals)
    )
    assert passes_luhn(replaced["4111111111111111"].text)
    iban = replaced["GB82WEST12345698765432"].text
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def test_dates_map_to_distinct_valid_dates_in_original_format(replaced):
    assert (
        len(
            {
                datetime.strptime(replaced[value].text, fmt)
                for value, fmt in DATE_FORMATS.items()
            }
        )
        == 1
    )
    days = set(map(date.fromisoformat, replaced[" ".join(DAYS)].text.split()))
    assert len(days) == len(DAYS) and all(1900 <= day.year <= 2099 for day in days)


def test_ordinal_dates_use_correct_suffix_and_preserve_case(replaced):
    dates = replaced[ORDINAL_DATES].text.split("; ")
    assert (
        len(replaced[ORDINAL_DATES].pii)
        == len(set(dates))
        == len(ORDINAL_DATES.split("; "))
    )
    for mixed_case, upper_case in zip(dates[::2], dates[1::2], strict=True):
        day, suffix, month, year = re.fullmatch(
            r"(\d+)(..) of ([A-Z][a-z]+) (\d{4})", mixed_case
        ).groups()
        assert suffix == (
            "th"
            if 3 < int(day) < 21
            else {"1": "st", "2": "nd", "3": "rd"}.get(day[-1], "th")
        )
        assert upper_case == f"{month} {day}{suffix}, {year}".upper()


def test_compressed_and_expanded_ipv6_get_same_pseudonym(replaced):
    short, full = (replaced[value].text for value in IPV6)
    assert ip_address(short) == ip_address(full) != ip_address(IPV6[0])
    assert (
        [len(short), len(full)] == list(map(len, IPV6))
        and short == short.lower()
        and full == full.upper()
    )


def test_adjacent_numbers_are_preserved_and_do_not_prevent_detection(replaced):
    for template, values in NUMERIC_CONTEXT_CASES.items():
        pseudonyms, row = [replaced[value].text for value in values], replaced[
            template.format(*values)
        ]
        assert [entity.pseudonym for entity in row.pii] == pseudonyms
        assert row.text == template.format(*pseudonyms)


def test_invalid_identifiers_are_unchanged(replaced):
    assert (replaced[INVALID_IDENTIFIERS].text, replaced[INVALID_IDENTIFIERS].pii) == (
        INVALID_IDENTIFIERS,
        [],
    )


def test_replaces_all_pii_in_dense_and_long_texts(replaced):
    assert [entity.kind for entity in replaced[DENSE_PII_TEXT].pii] == [
        "phone",
        "card",
        "ip",
        "phone",
        "ip",
        "date",
        "email",
    ]
    assert replaced[DENSE_PII_TEXT].text.count(replaced["192.0.2.44"].text) == 2
    assert len({entity.pseudonym for entity in replaced[LONG_TEXT].pii}) == 3_000
    assert re.sub("[0-9]", "0", replaced[LONG_TEXT].text) == re.sub(
        "[0-9]", "0", LONG_TEXT
    )


def test_edge_case_rows_are_unchanged_and_plan_has_no_python_udfs(spark, capsys):
    docs = with_clashing_columns(
        make_documents(
            spark, [*make_edge_case_rows(), (1, "7" * 50_000), (2, "a." * 20_000 + "@")]
        )
    )
    result = pseudonymize(docs, KEY)
    assert_same_rows(result.collect(), docs.withColumn("pii", array()).collect())
    result.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_replaces_all_pii_in_sample_data_and_preserves_other_texts(spark, medium):
    originals = dict(
        queries.read_table(spark, medium, "documents")
        .select("doc_id", "text")
        .collect()
    )
    for row in queries.pseudonymized_documents(spark, medium).collect():
        pii_values = re.findall(
            r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+(?:\.\d+){3}",
            originals[row.doc_id],
        )
        pii_values = [
            value for value in pii_values if not value.isdigit() or passes_luhn(value)
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert pii_values or row.text == originals[row.doc_id]

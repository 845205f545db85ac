"""Replace PII in text with format-preserving pseudonyms, using only built-in Spark functions.

Each value that passes validation is mapped to a valid value of the same format by a permutation with a secret key.
Equal values get the same pseudonym across documents and runs, regardless of spacing or punctuation. Distinct
values get distinct pseudonyms, and no lookup table is stored.

| kind  | validation                        | preserved in the pseudonym                                |
| ----- | --------------------------------- | --------------------------------------------------------- |
| email | syntax                            | character classes and case; top-level domain              |
| iban  | length; mod-97 checksum           | country; character classes; valid check digits            |
| card  | network prefix; Luhn checksum     | first digit; valid check digit                            |
| ssn   | area, group and serial ranges     | the same ranges                                           |
| phone | NANP or E.164                     | country code 1 and NANP rules, or the first two digits    |
| ip    | four octets up to 255             | digit count of each octet                                 |
| ipv6  | unicast address of eight groups   | first group; zeros; digit count of the remaining groups   |
| date  | valid date from 1900 to 2099      | date format                                               |

Pseudonymized data is still personal data: it can be reversed with the key, and possibly by frequency analysis.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    flatten,
    floor,
    format_string,
    left,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from larder.llm.columns import let, with_struct_fields
from larder.llm.feistel import field, permute

_DIGITS, _UPPER, _LOWER = (
    (ord(first), ord(last)) for first, last in ("09", "AZ", "az")
)
# The 73,049 days from this date through 2099 are factored into two Feistel fields.
_FIRST_DAY = "1900-01-01"
_DAY_FACTORS = (4297, 17)
_YEAR = r"(?:19|20)\d\d"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_SHORT_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_MONTH, _SHORT_MONTH = (
    f"(?=[A-Z])(?:{names}|{names.upper()})" for names in (_MONTHS, _SHORT_MONTHS)
)
_ORDINAL = r"(?<=\d)(?i:st|nd|rd|th)"
_DAY = rf"\d\d?(?:{_ORDINAL})?"
# Date formats and their regexes. The first format that parses a value as a valid date is used.
_DATE_PATTERNS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{_YEAR}/\d\d/\d\d",
    "yyyy.MM.dd": rf"{_YEAR}\.\d\d\.\d\d",
    "MM-dd-yyyy": rf"\d\d-\d\d-{_YEAR}",
    "dd-MM-yyyy": rf"\d\d-\d\d-{_YEAR}",
    "MM/dd/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{_YEAR}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{_YEAR}",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR}",
    "MMMM d, yyyy": f"{_MONTH} {_DAY}, {_YEAR}",
    "MMM d, yyyy": f"{_SHORT_MONTH} {_DAY}, {_YEAR}",
    "MMMM d yyyy": f"{_MONTH} {_DAY} {_YEAR}",
    "MMM d yyyy": f"{_SHORT_MONTH} {_DAY} {_YEAR}",
    "d MMMM yyyy": f"{_DAY} {_MONTH} {_YEAR}",
    "d MMM yyyy": f"{_DAY} {_SHORT_MONTH} {_YEAR}",
    "d 'of' MMMM yyyy": f"{_DAY} (?:of|OF) {_MONTH} {_YEAR}",
    "dd-MMM-yyyy": rf"\d\d-{_SHORT_MONTH}-{_YEAR}",
    "d-MMM-yyyy": rf"\d-{_SHORT_MONTH}-{_YEAR}",
}
# IBAN lengths by country (ISO 13616), needed to tell where a space-separated IBAN ends and the next word begins.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
# Match boundaries: a value must not be part of a word or of a longer dotted number.
_BEFORE = r"(?<![0-9A-Za-z])(?<!\d\.)"
_AFTER = r"(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))"
_GROUPED_CARD = r"[2-6]\d{3}(?:[ -]\d{4}){3}"
_GROUPED_CARD_LENGTH = 19


class PiiFormat(NamedTuple):
    """A PII type with its regex and its `pseudonym(value, key)` function, which returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in `text` with pseudonyms and add a `pii` array of (kind, pseudonym) in order of occurrence.

    All other text is unchanged, including values that fail validation. A null text stays null and gets an empty
    array. If two valid values overlap, the one that starts first is replaced. Rows are processed independently, so
    duplicates are preserved and there is no shuffle.
    """
    return with_struct_fields(docs, pseudonymize_text("text", key))


def pseudonymize_text(text: Column | str, key: str) -> Column:
    """Return the (text, pii) struct for `pseudonymize`. Anyone with the query plan can compute the pseudonyms."""
    if not key:
        raise ValueError("pseudonyms need a key")
    text = (col(text) if isinstance(text, str) else text).cast("string")
    pii_pattern = _build_pii_pattern()

    def build_replacement(value: Column) -> Column:
        def build_entry(kind: str | None, pseudonym: Column) -> Column:
            return struct(
                lit(kind).alias("kind"),
                pseudonym.alias("pseudonym"),
                value.alias("value"),
            )

        def try_format(fmt: PiiFormat) -> Column:
            derived_key = lit(hashlib.sha256(f"{fmt.kind}:{key}".encode()).hexdigest())
            return when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                build_entry(fmt.kind, fmt.pseudonym(value, derived_key)),
            )

        return coalesce(*map(try_format, PII_FORMATS), build_entry(None, lit(None)))

    def join_parts(parts: Column) -> Column:
        return array_join(
            transform(parts, lambda part: coalesce(part.pseudonym, part.value)), ""
        )

    def apply_replacements(replacements: Column) -> Column:
        valid = F.filter(flatten(replacements), lambda part: part.pseudonym.isNotNull())
        new_text = when(
            size(valid) > 0,
            _replace_matches(text, pii_pattern, transform(replacements, join_parts)),
        ).otherwise(text)
        return struct(
            new_text.alias("text"),
            transform(valid, lambda part: part.dropFields("value")).alias("pii"),
        )

    # Every format contains a digit or an @, and prefiltering on those is much cheaper than running the full regex.
    matches = regexp_extract_all(
        when(text.rlike("[0-9@]"), text).otherwise(""), lit(pii_pattern), 0
    )
    return let(
        transform(matches, lambda match: transform(_parts(match), build_replacement)),
        apply_replacements,
    )


def _build_pii_pattern() -> str:
    """Build a regex for any PII value or a run of 5+ four-digit groups, where a card number may start at any group."""
    any_format = "|".join(fmt.pattern for fmt in PII_FORMATS)
    digit_group = rf"(?:(?={_GROUPED_CARD})|(?!{any_format}))\d{{4}}{_AFTER}"
    return (
        rf"{_BEFORE}(?:[2-6]\d{{3}}(?:[ -]{digit_group}){{4,}}+|{any_format}){_AFTER}"
    )


def _parts(match: Column) -> Column:
    """Split a run of digit groups, left to right, into valid card numbers and the text between them.

    Any other match is returned as a single part.
    """

    def classify_window(window: Column) -> Column:
        passes_luhn = _luhn_sum(_strip_non_alphanumerics(window)) % 10 == 0
        return when(window.rlike(f"^{_GROUPED_CARD}") & passes_luhn, "c").otherwise("-")

    def split_window(window: Column, marker: Column) -> Column:
        card = left(window, lit(_GROUPED_CARD_LENGTH))
        separator = substring(window, _GROUPED_CARD_LENGTH + 1, 1)
        return when(marker == "c", array(card, separator)).when(
            marker == "-", array(left(window, lit(5)))
        )

    def split_windows(windows: Column) -> Column:
        # A card number consumes the next three groups, even if another one appears to start in them.
        markers = regexp_replace(
            array_join(transform(windows, classify_window), ""), "c...", "c==="
        )
        return flatten(
            F.filter(
                zip_with(windows, _split_characters(markers), split_window),
                lambda parts: parts.isNotNull(),
            )
        )

    windows = regexp_extract_all(
        match, lit(rf"(?=(.{{1,{_GROUPED_CARD_LENGTH + 1}}}))\d{{4}}"), 1
    )
    return when(
        match.rlike(r"^\d{4}(?:[ -]\d{4}){4,}+$"), let(windows, split_windows)
    ).otherwise(array(match))


def _pseudonymize_email(value: Column, key: Column) -> Column:
    prefix, tld = (regexp_extract(value, r"(.*)(\..*)", group) for group in (1, 2))
    permuted = _replace_matches(
        prefix,
        "[0-9A-Za-z]",
        _split_characters(
            _permute_alphanumerics(lower(_strip_non_alphanumerics(prefix)), key)
        ),
    )

    def restore_case(old_char: Column, new_char: Column) -> Column:
        return when(old_char.between("A", "Z"), upper(new_char)).otherwise(new_char)

    return concat(
        array_join(
            zip_with(
                _split_characters(prefix), _split_characters(permuted), restore_case
            ),
            "",
        ),
        tld,
    )


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    compact = _strip_non_alphanumerics(value)
    country, check_digits, account = (
        regexp_extract(compact, "(..)(..)(.*)", group) for group in (1, 2, 3)
    )

    def build_iban(new_account: Column) -> Column:
        return format_string(
            "%s%02d%s",
            country,
            98 - _modulo_97(concat(new_account, country, lit("00"))),
            new_account,
        )

    is_valid = F.length(compact).between(15, 34) & (
        _modulo_97(concat(account, country, check_digits)) == 1
    )
    return when(
        is_valid,
        _restore_separators(
            value,
            let(_permute_alphanumerics(account, concat(key, country)), build_iban),
        ),
    )


def _pseudonymize_card(value: Column, key: Column) -> Column:
    digits = _strip_non_alphanumerics(value)
    network, account = (regexp_extract(digits, "(.)(.*).", group) for group in (1, 2))

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload, pmod(-_luhn_sum(concat(payload, lit("0"))), 10).cast("string")
        )

    new_payload = concat(network, _permute_alphanumerics(account, concat(key, network)))
    return when(
        _luhn_sum(digits) % 10 == 0,
        _restore_separators(value, let(new_payload, append_check_digit)),
    )


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    area, group, serial = (split(value, "-")[index].cast("int") for index in range(3))
    fields = array(
        field(area, (1, 665), (667, 899)),
        field(group, (1, 99)),
        field(serial, (1, 9999)),
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    pseudonym = let(
        permute(fields, key),
        lambda parts: format_string("%03d-%02d-%04d", parts[0], parts[1], parts[2]),
    )
    return when(is_valid, pseudonym)


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    digits = _strip_non_alphanumerics(value)

    def build_nanp_field(digit: Column, index: Column) -> Column:
        # Area codes and exchanges begin with 2 to 9.
        digit = digit.cast("int")
        return when(index.isin(0, 3), field(digit, (2, 9), (0, 1))).otherwise(
            field(digit, (0, 9))
        )

    national_digits = permute(
        transform(_split_characters(right(digits, lit(10))), build_nanp_field), key
    )
    nanp_number = concat(
        left(digits, F.length(digits) - 10),
        array_join(national_digits.cast("array<string>"), ""),
    )
    country, number = (regexp_extract(digits, "(..)(.*)", group) for group in (1, 2))
    international_number = concat(
        country, _permute_alphanumerics(number, concat(key, country))
    )
    is_international = value.startswith("+") & ~digits.rlike(r"^1\d{10}$")
    return _restore_separators(
        value, when(is_international, international_number).otherwise(nanp_number)
    )


def _pseudonymize_ipv4(value: Column, key: Column) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    fields = transform(octets, lambda octet: field(octet, (0, 9), (10, 99), (100, 255)))
    return when(
        array_max(octets) <= 255,
        array_join(permute(fields, key).cast("array<string>"), "."),
    )


def _pseudonymize_ipv6(value: Column, key: Column) -> Column:
    nonzero_hex_pattern = "[1-9A-Fa-f][0-9A-Fa-f]*"
    prefix, suffix = (regexp_extract(value, "(....)(.*)", group) for group in (1, 2))

    def build_group_field(digits: Column) -> Column:
        return field(
            conv(digits, 16, 10).cast("int"),
            *((16**power, 16 ** (power + 1) - 1) for power in range(4)),
        )

    fields = transform(
        regexp_extract_all(suffix, lit(nonzero_hex_pattern), 0), build_group_field
    )
    groups = transform(
        permute(fields, concat(key, lower(prefix))), lambda number: F.hex(number)
    )
    pseudonym = concat(prefix, _replace_matches(suffix, nonzero_hex_pattern, groups))
    num_double_colons, num_groups = (
        regexp_count(value, lit(pattern)) for pattern in ("::", "[^:]+")
    )
    is_valid = ((num_double_colons == 0) & (num_groups == 8)) | (
        (num_double_colons == 1) & (num_groups < 8)
    )
    return when(
        is_valid,
        let(
            pseudonym,
            lambda addr: when(value.rlike("[A-F]"), addr).otherwise(lower(addr)),
        ),
    )


def _pseudonymize_date(value: Column, key: Column) -> Column:
    def try_parse(date_format: str, pattern: str) -> Column:
        date = when(
            value.rlike(f"^{pattern}$"),
            try_to_date(regexp_replace(value, _ORDINAL, ""), date_format),
        )
        return when(
            date.isNotNull(),
            struct(date.alias("day"), lit(date_format).alias("notation")),
        )

    def permute_date(parsed: Column) -> Column:
        (high_radix, low_radix), epoch = _DAY_FACTORS, lit(_FIRST_DAY).cast("date")
        day_offset = datediff(parsed.day, epoch)
        fields = array(
            field(floor(day_offset / low_radix), (0, high_radix - 1)),
            field(day_offset % low_radix, (0, low_radix - 1)),
        )
        new_date = date_add(
            epoch,
            let(permute(fields, key), lambda parts: parts[0] * low_radix + parts[1]),
        )
        return when(
            parsed.isNotNull(), call_function("date_format", new_date, parsed.notation)
        )

    def restore_ordinal_suffix(pseudonym: Column) -> Column:
        day = regexp_extract(pseudonym, r"\d+", 0)
        suffix = (
            when(day.isin("1", "21", "31"), "st")
            .when(day.isin("2", "22"), "nd")
            .when(day.isin("3", "23"), "rd")
        )
        with_suffix = regexp_replace(
            pseudonym, lit(r"\b\d\d?\b"), concat(day, suffix.otherwise("th"))
        )
        return when(value.rlike(_ORDINAL), with_suffix).otherwise(pseudonym)

    def restore_case(pseudonym: Column) -> Column:
        return when(value == upper(value), upper(pseudonym)).otherwise(pseudonym)

    parsed = coalesce(
        *(
            try_parse(*format_and_pattern)
            for format_and_pattern in _DATE_PATTERNS.items()
        )
    )
    return reduce(let, [permute_date, restore_ordinal_suffix, restore_case], parsed)


def _permute_alphanumerics(chars: Column, key: Column) -> Column:
    """Apply a keyed permutation to an ASCII alphanumeric string, preserving the character class at each position."""
    fields = transform(
        _split_characters(chars),
        lambda char: field(F.ascii(char), _DIGITS, _UPPER, _LOWER),
    )
    return array_join(transform(permute(fields, key), lambda code: F.char(code)), "")


def _luhn_sum(digits: Column) -> Column:
    def compute_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(
        _split_characters(reverse(digits)).cast("array<int>"), compute_term
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x)


def _modulo_97(chars: Column) -> Column:
    """Convert letters to numbers (A = 10, B = 11, ...) and return the resulting integer modulo 97."""
    numbers = transform(
        _split_characters(chars), lambda char: conv(char, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )


def _split_characters(text: Column) -> Column:
    return split(text, "")


def _strip_non_alphanumerics(value: Column) -> Column:
    return regexp_replace(value, "[^0-9A-Za-z]", "")


def _restore_separators(value: Column, chars: Column) -> Column:
    return _replace_matches(value, "[0-9A-Za-z]", _split_characters(chars))


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` in `text` with the corresponding element of `replacements`."""
    return array_join(
        zip_with(
            split(text, pattern),
            replacements,
            lambda prefix, value: concat_ws("", prefix, value),
        ),
        "",
    )


def _build_iban_pattern() -> str:
    """Build an IBAN regex that tries the country-specific length first and falls back to any length."""
    by_country = (
        rf"(?:{codes})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback = r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7} [0-9A-Z]{0,3}\d)"
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join([*by_country, fallback])})"


# Order matters: if several formats match at the same position, the first takes precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[0-9A-Za-z][\w.%+-]{0,63}@(?:[0-9A-Za-z-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", _build_iban_pattern(), _pseudonymize_iban),
    PiiFormat(
        "card",
        _GROUPED_CARD + r"|[2-6]\d{3}(?:\d{9,15}|(?:\.\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\)[ -]?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ ()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ip", r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}", _pseudonymize_ipv4
    ),
    PiiFormat(
        "ipv6",
        r"(?i:(?:[23][0-9a-f]|f[cde])[0-9a-f]{2}(?:::?[0-9a-f]{1,4}){1,7})",
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "date", "|".join(dict.fromkeys(_DATE_PATTERNS.values())), _pseudonymize_date
    ),
)

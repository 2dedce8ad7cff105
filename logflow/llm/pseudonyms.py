"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone and identity numbers, dates, network addresses, mail addresses and
credentials are found by pattern, validated, and replaced by a keyed permutation of their own
format: a valid card number becomes another valid one, a date another date. Equal values get
equal pseudonyms in all texts, and different values different ones, so links survive.

A value is a row of symbols, each below its own radix. The permutation is a Feistel network
over them: in turn, the symbols at odd and at even places are shifted by a keyed hash of the
others. All steps are SQL expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"
_PASSWORD, _TOKEN = "password|passwd|pwd", "secret|token|api_key"
_IS, _QUOTE = r"\s{0,3}[=:]\s{0,3}", r"[\"']?"
#: What is replaced; text around it that only marks its kind stays as it is. The first pattern that
#: matches at a place decides, so credentials come first: they may look like anything.
PATTERNS = {
    "credential": rf"(?i:(?<=\b(?:{_PASSWORD}){_IS}{_QUOTE})|"
                  rf"(?<=\b(?:{_TOKEN})\s{{0,3}}=\s{{0,3}}{_QUOTE})|"
                  rf"(?<=\b(?:{_TOKEN}):\s{{0,3}}{_QUOTE})(?=[^\s\"']*\d))"
                  r"[^\s\"'=:][^\s\"']{5,}",
    "access key": r"(?<=\bAKIA)[0-9A-Z]{16}\b",
    "mail address": r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}_.-]+(?=\.[A-Za-z]{2,})",
    "date": r"(?<![\w.-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d?\.\d\d?\.(?:19|20)\d\d|"
            r"\d\d?/\d\d?/(?:19|20)\d\d)(?![\w-])",
    "network address": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)",
    "long network address":
        rf"(?<![\w:.])(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]{{0,39}}\d){_HEX}(?::{_HEX}){{0,6}}::"
        rf"(?:{_HEX}(?::{_HEX}){{0,6}})?)(?![\w:])",
    "account number": r"(?<!\w)[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}"
                      r"(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?(?!\w)",
    "phone number": r"\(\d{3}\) ?\d{3}[ -]\d{4}(?!\w)|"
                    r"(?:(?<![\w-])|(?<=\+1-))\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
    # +1 stays before a number in groups, which is found as above.
    "international phone number":
        r"(?<![\w+])\+(?:3[34](?: ?\(0\))?(?:[ .-]?\d){9}|"
        r"(?!1\D|3[34])[1-9](?:[ .()/-]{0,2}\d){7,14})(?!\w)",
    "European phone number":
        r"(?<![\w.,+-])(?:0[1-9](?:[ .-]\d\d){4}|0[1-9]\d{1,3}[ /-]\d{4,7}|"
        r"[6-9]\d\d(?:[ -]\d\d){3})(?![\w-])",
    "identity number": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card number": r"(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
}
#: How the text before a credential or access key ends.
_BEFORE_SECRETS = rf"(?i)\b(?:{_PASSWORD}|{_TOKEN}){_IS}{_QUOTE}$|AKIA$"
_FOUND = "|".join(PATTERNS.values())
_EPOCH = "date'1900-01-01'"
_DAYS = (17, 4297)  # their product is the number of days from 1900 to 2099


def _permuted(symbols: str, radixes: str, key: str) -> str:
    """SQL for the permutation of an array of symbols under an array of radixes."""
    return f"""transform(array({radixes}), radixes -> aggregate(
        sequence(1, {ROUNDS}), cast({symbols} AS array<int>), (state, turn) -> transform(
        array(sha2(concat_ws(',', '{key}', turn, size(state),
                             array_join(filter(state, (x, i) -> (i + turn) % 2 = 0), ',')), 256)),
        hash -> transform(state, (x, i) -> if((i + turn) % 2 = 0, x, pmod(
            x + cast(conv(substr(hash, 1 + 4 * ((i div 2) % 16), 4), 16, 10) AS int),
            element_at(radixes, i + 1)))))[0]))[0]"""


#: The kind of a found value ``v``. Apart from credentials, each kind has its own look.
_KIND = """CASE WHEN secret THEN 'secret' WHEN v LIKE '%@%' THEN 'mail'
    WHEN v RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}$' THEN 'date'
    WHEN v RLIKE '^[0-9]+([.][0-9]+){3}$' THEN 'address'
    WHEN v RLIKE '^[0-9]([ -]?[0-9]){12,18}$' THEN 'card'
    WHEN v RLIKE '^[A-Z]{2}[0-9]{2}' THEN 'account'
    WHEN v LIKE '%:%' THEN 'hex' WHEN v LIKE '+%' THEN 'abroad' WHEN v LIKE '(%' THEN 'area'
    WHEN v RLIKE '^0[1-9]([ .-][0-9]{2}){4}$|^0[1-9][0-9]{1,3}[ /-][0-9]{4,7}$' THEN 'trunk'
    WHEN v RLIKE '^[6-9][0-9]{2}([ -][0-9]{2}){3}$' THEN 'mobile' ELSE 'other' END"""


def _pseudonym(key: str) -> str:
    """SQL for the pseudonym of one found value ``v`` of a ``kind``, or null if it is not valid."""
    day = f"datediff(walk.d, {_EPOCH})"
    moved = f"""date_add({_EPOCH}, aggregate({_permuted(
        f"array({day} div {_DAYS[1]}, {day} % {_DAYS[1]})", f"array{_DAYS}", key)},
        0, (a, x) -> a * {_DAYS[1]} + x))"""
    # A date moves on until it reads like the old one: with a one-digit part or without, and
    # only as day-first or also as month-first. So different dates stay different.
    date = f"""aggregate(sequence(1, 100), struct(try_to_date(v, f) AS d, false AS alike),
        (walk, step) -> if(walk.alike OR walk.d IS NULL, walk, transform(array({moved}), d -> struct(
            d AS d, (f LIKE '%MM%' OR month(d) < 10 OR day(d) < 10)
                AND (f NOT LIKE 'd%/%' OR day(d) > 12) AS alike))[0]),
        walk -> date_format(walk.d, f))"""
    short = "v RLIKE '^[0-9][./]|[./][0-9][./]'"
    month_first = f"if({short}, 'M/d/yyyy', 'MM/dd/yyyy')"
    form = f"""CASE WHEN v LIKE '%-%' THEN 'yyyy-MM-dd'
        WHEN v LIKE '%.%' THEN if({short}, 'd.M.yyyy', 'dd.MM.yyyy')
        WHEN try_to_date(v, {month_first}) IS NOT NULL THEN {month_first}
        ELSE if({short}, 'd/M/yyyy', 'dd/MM/yyyy') END"""
    address = _permuted("transform(split(v, '[.]'), x -> cast(x AS int))",
                        "array(256, 256, 256, 256)", key)
    # Characters: each keeps its class, given by the code of its first member and its size.
    # Letters beyond ASCII stay near their place in the code table. The leading digits of phone
    # number groups are 2 to 9, a card number keeps its first digit, an account its country, and
    # phone numbers keep the country code or the digits that mark them.
    classes = r"""transform(split(v, ''), (c, i) -> CASE
        WHEN kind = 'card' AND (i = 0 OR i = length(v) - 1) THEN struct(c, 0 AS low, 1 AS n)
        WHEN kind = 'account' AND i < 4 THEN struct(c, 0 AS low, 1 AS n)
        WHEN kind = 'abroad' AND (i < 3 OR substr(v, i, 3) = '(0)') THEN struct(c, 0 AS low, 1 AS n)
        WHEN kind = 'trunk' AND i = 0 THEN struct(c, 0 AS low, 1 AS n)
        WHEN kind = 'trunk' AND i = 1 THEN struct(c, 49 AS low, 9 AS n)
        WHEN kind = 'mobile' AND i = 0 THEN struct(c, 54 AS low, 4 AS n)
        WHEN kind = 'area' AND substr(v, i, 1) IN ('(', ' ', ')') AND c BETWEEN '0' AND '9'
            THEN if(c < '2', struct(c, 48 AS low, 2 AS n), struct(c, 50 AS low, 8 AS n))
        WHEN c BETWEEN '0' AND '9' THEN struct(c, 48 AS low, 10 AS n)
        WHEN c BETWEEN 'a' AND 'z' THEN struct(c, 97 AS low, if(kind = 'hex', 6, 26) AS n)
        WHEN c BETWEEN 'A' AND 'Z' THEN struct(c, 65 AS low, if(kind = 'hex', 6, 26) AS n)
        WHEN c BETWEEN 'à' AND 'ö' THEN struct(c, 224 AS low, 23 AS n)
        WHEN c BETWEEN 'À' AND 'Ö' THEN struct(c, 192 AS low, 23 AS n)
        WHEN ascii(c) BETWEEN 216 AND 65535 AND c RLIKE '\\p{L}'
            THEN struct(c, ascii(c) div 8 * 8 AS low, 8 AS n)
        ELSE struct(c, 0 AS low, 1 AS n) END)"""
    symbols = "transform(classes, k -> if(k.n = 1, 0, ascii(k.c) - k.low))"
    characters = f"""transform(array({classes}), classes -> array_join(zip_with(
        {_permuted(symbols, "classes.n", key)}, classes, (x, k) -> CASE WHEN k.n = 1 THEN k.c
            WHEN k.low < 128 THEN chr(k.low + x)
            ELSE decode(unhex(lpad(hex(k.low + x), 4, '0')), 'UTF-16BE') END), ''))[0]"""
    # The last digit of a card number and an account's two check digits follow from the others.
    card = f"""transform(array({characters}), w -> concat(left(w, length(w) - 1),
        pmod(10 - {_luhn("concat(left(w, length(w) - 1), '0')")}, 10)))[0]"""
    account = f"""transform(array({characters}), w -> concat(left(w, 2), lpad(
        98 - {_remainder("concat(left(w, 2), '00', substr(w, 5))")}, 2, '0'), substr(w, 5)))[0]"""
    return f"""CASE kind WHEN 'date' THEN transform(array({form}), f -> {date})[0]
        WHEN 'address' THEN array_join({address}, '.')
        WHEN 'card' THEN if({_luhn("v")} = 0, {card}, NULL)
        WHEN 'account' THEN if({_remainder("v")} = 1, {account}, NULL)
        ELSE {characters} END"""


def _remainder(account: str) -> str:
    """SQL for an international account number modulo 97: 1 if it is valid."""
    return f"""aggregate(transform(array(replace({account}, ' ', '')),
        w -> split(concat(substr(w, 5), left(w, 4)), ''))[0], 0, (a, c) -> cast(if(
        c BETWEEN '0' AND '9', a * 10 + ascii(c) - 48, a * 100 + ascii(c) - 55) % 97 AS int))"""


def _luhn(number: str) -> str:
    """SQL for the Luhn sum of a number's digits modulo 10: 0 if the number is valid."""
    return f"""pmod(aggregate(transform(split(reverse(regexp_replace({number}, '[ -]', '')), ''),
        (c, i) -> if(i % 2 = 0, cast(c AS int), cast(c AS int) * 2 - if(c > '4', 9, 0))),
        0, (a, x) -> a + x), 10)"""


def pseudonymize(df: DataFrame, text_column: str, key: str,
                 count_column: str | None = None) -> DataFrame:
    """The table with pseudonyms in place of the valid values found in its texts, and how many
    those are in ``count_column`` if one is named. All other columns and rows stay as they are.

    A null text stays null, with no values. Texts of any length are searched whole; those
    without a digit or a mark that all the patterns need skip the search. The permutation can
    be undone with the key, which is part of the query plan: keep both from readers.
    """
    text = f"`{text_column.replace('`', '``')}`"
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern, marks = (regex.replace("\\", "\\\\").replace("'", "\\'")
                      for regex in (_FOUND, _BEFORE_SECRETS))
    value = f"""transform(array(right(gaps[n], 30) RLIKE '{marks}'), secret ->
        transform(array({_KIND}), kind -> {_pseudonym(secret)})[0])[0]"""
    result = F.expr(f"""transform(
        array(if({text} RLIKE '[0-9@=:]|AKIA', regexp_extract_all({text}, '{pattern}', 0), array())),
        found -> transform(array(if(size(found) = 0, array(), split({text}, '{pattern}', -1))),
        gaps -> transform(array(transform(found, (v, n) -> {value})), changed -> struct(
            if(size(found) = 0, {text}, array_join(zip_with(gaps,
                zip_with(found, changed, (old, new) -> coalesce(new, old)),
                (gap, value) -> concat(gap, coalesce(value, ''))), '')) AS text,
            size(filter(changed, new -> new IS NOT NULL)) AS n))[0])[0])[0]""")
    others = [name for name in (text_column, count_column) if name]
    changed = df.withColumns(dict(zip(others, (result["text"], result["n"]))))
    return changed

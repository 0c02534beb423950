"""Personal data in texts, found by anchor expansion.

One Aho-Corasick pass over a text finds short anchors: at-signs, plus signs,
digits, URL schemes and words that announce an account number.  A small parser
for each kind then expands from the anchor to the boundaries of the address or
number and validates it, so everything else in the text is read only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import SPANS_SCHEMA, in_order
from .text import map_texts

Finder = Callable[[str], list[tuple[str, int, int]]]
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "login", "account"]

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# User name and password inside a URL, up to its at-sign.
LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=-]+:[A-Za-z0-9._~%!$&'*+,;=-]+(?=@)")
# What may stand between a cue and its number; its group is the separator, if there is one.
GAP = re.compile(r"(?:\x20?(?:[Nn]o\.?|NO\.|[Nn]umber|NUMBER|[Nn]r\.?))?\x20?([:=#]?)\x20?")
# Dates, spans of years and amounts with decimals are no account numbers.
NO_DATE = r"(?!(?:19|20)[0-9]{2}-(?:[0-9]{2}-[0-9]{2}|(?:19|20)[0-9]{2})(?![\x20-]?[0-9]))"
ACCOUNT = re.compile(NO_DATE + r"[A-Z]{0,2}[0-9][0-9A-Z\x20-]{4,32}[0-9A-Z](?![0-9]*[.,][0-9])")
BARE_ACCOUNT = re.compile(r"(?<![A-Za-z])" + NO_DATE + r"[A-Z]{0,2}[0-9](?:[\x20-]?[0-9]){5,33}(?![0-9A-Za-z]|[.,][0-9])")
# Characters of an IBAN in each country.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBANS = {country: re.compile(rf"(?<![A-Za-z]){country}[0-9]{{2}}(?:[\x20-]?[0-9A-Z]){{{size - 4}}}(?![0-9A-Za-z])")
         for size, countries in IBAN_SIZES.items() for country in countries.split()}
ACCOUNT_CUES = ["account", "iban", "konto", "compte", "cuenta", "rekening"]

EMAIL_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DIGITS = "0123456789"


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    anchors = {"@": "email", "+": "phone", "://": "login", **{d: "card" for d in DIGITS},
               **{"." + d: "ip" for d in DIGITS}}
    for cue in ACCOUNT_CUES:
        anchors |= {form: "account" for form in (cue, cue.capitalize(), cue.upper())}
    for anchor, kind in anchors.items():
        found.add_word(anchor, (kind, len(anchor)))
    found.make_automaton()
    return found


ANCHORS = _automaton()


def _run_start(text: str, at: int, least: int, allowed) -> int:
    """Start of the run of allowed characters that ends before ``at``, not before ``least``."""
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        value = int(d) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(found: str) -> str:
    return "".join(c for c in found if c in DIGITS)


def _iban(found: str) -> bool:
    """Whether the check digits are right."""
    signs = [str(int(c, 36)) for c in found if c not in " -"]
    return int("".join(signs[4:] + signs[:4])) % 97 == 1


def _account(text: str, at: int) -> tuple[re.Match | None, bool]:
    """The number that follows a cue ending before ``at``, and whether it is an account's: an IBAN, or enough digits."""
    gap = GAP.match(text, at)
    iban = IBANS.get(text[gap.end():gap.end() + 2])
    match = iban and iban.match(text, gap.end())
    if match and _iban(match.group()):
        return match, True
    match = (ACCOUNT if gap.group(1) else BARE_ACCOUNT).match(text, gap.end())
    return match, bool(match) and len(_digits(match.group())) >= 6


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data by start, then kind.

    Per kind, matches are leftmost and do not overlap.  A match that fails its
    check (octets over 255, a wrong check digit, too few digits) is dropped
    together with the characters it covers.
    """
    found, done = [], dict.fromkeys(KINDS, 0)
    for last, (kind, size) in ANCHORS.iter(text):
        at = last - size + 1
        if at < done[kind]:
            continue
        if kind == "card":
            match = CARD.match(text, at)
            valid = match and 14 <= len(digits := _digits(match.group())) <= 19 and _luhn(digits)
        elif kind == "email":
            start = _run_start(text, at, done[kind], EMAIL_LOCAL)
            match = valid = EMAIL.match(text, start) if start < at else None
        elif kind == "ip":
            match = IP.match(text, _run_start(text, at, done[kind], DIGITS))
            valid = match and all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match.groups())
        elif kind == "phone":
            match = PHONE.match(text, at)
            valid = match and 10 <= len(_digits(match.group())) <= 15
        elif kind == "login":
            match = valid = LOGIN.match(text, last + 1)
        else:
            match, valid = _account(text, last + 1)
        if match:
            done[kind] = match.end()
            if valid:
                found.append((kind, match.start(), match.end()))
    return in_order(found, KINDS) if found else found


def masking_edits(text: str, also: Finder | None = None) -> list[tuple[int, int, str]]:
    """Replacements (start, end, new text) of every span, or run of overlapping spans, by its kind, as in ``<EMAIL>``.

    ``also`` finds further spans to mask.
    """
    found, edits = find_personal_data(text), []
    if also and (more := also(text)):
        found = sorted([*found, *more], key=lambda s: s[1])
    for kind, start, end in found:
        if edits and start < edits[-1][1]:
            edits[-1] = (edits[-1][0], max(end, edits[-1][1]), edits[-1][2])
        else:
            edits.append((start, end, f"<{kind.upper()}>"))
    return edits


def mask_text(text: str, also: Finder | None = None) -> str:
    """The text with its masking edits applied."""
    parts, done = [], 0
    for start, end, new in masking_edits(text, also):
        parts += [text[done:start], new]
        done = end
    return "".join([*parts, text[done:]])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the ``spans`` in its whole text (none for a NULL text)."""
    return map_texts(docs, text, [id_col], SPANS_SCHEMA, lambda t: (find_personal_data(t),))


def mask_personal_data(docs: DataFrame, text: str = "text", length: str = "n_chars",
                       also: Finder | None = None) -> DataFrame:
    """The documents with personal data masked in their texts, and what ``also`` finds in them.

    NULL texts stay NULL.  A ``length`` column, where there is one, follows the
    new text; all other columns are returned as they are.
    """
    others = [c for c in docs.columns if c != text]
    row = F.struct(F.col(text).isNull().alias("__none"), *[F.col(f"`{c.replace('`', '``')}`") for c in others]).alias("__row")
    masked = map_texts(docs, text, [row], "__masked string", lambda t: (mask_text(t, also),))
    new = F.when(~F.col("__row.__none"), F.col("__masked"))
    out = {c: F.col("__row").getField(c) for c in others} | {text: new}
    if length in others:
        out[length] = F.length(new).cast(docs.schema[length].dataType)
    return masked.select(*[out[c].alias(c) for c in docs.columns])

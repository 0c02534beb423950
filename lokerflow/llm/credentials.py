"""Secrets in texts, with multipart credentials linked inside their scope.

Strong patterns are reported on their own.  Weak parts (a user name, a random
looking string, a service address) mean little alone; they are reported only
when complementary parts stand close together in one section of the text, as
in a configuration block that holds a key identifier, its secret and a host.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame

from .spans import SPANS_SCHEMA, in_order
from .text import map_texts

BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "identifier", "secret", "endpoint"]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|client_?id|key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.@-]+)""",
                        re.IGNORECASE | re.ASCII)
# The scheme is only tried at the start of a run of its characters, which keeps long runs cheap.
ENDPOINT = re.compile(r"""(?<![a-z0-9+])[a-z0-9+]+://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]+""",
                      re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SECTION = re.compile(r"\n[\x20\t\r]*\n")

# Characters between two parts that still belong to one credential.
REACH = 200
# What completes what.
COMPLEMENTS = {"identifier": {"secret"}, "endpoint": {"secret"}, "secret": {"identifier", "endpoint"}}
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}


def _strong(text: str, assigned: bool) -> list[tuple[str, int, int]]:
    found = [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if assigned:
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return found


def _weak(text: str) -> list[tuple[str, int, int]]:
    """Identifiers, endpoints and random-looking strings; what stands inside an address belongs to the address."""
    found = [("identifier", *m.span(1)) for m in IDENTIFIER.finditer(text)]
    endpoints = [m.span() for m in ENDPOINT.finditer(text)]
    starts = [start for start, _ in endpoints]
    for m in RANDOM.finditer(text):
        part, before = m.group(), bisect_right(starts, m.end() - 1) - 1
        if before >= 0 and endpoints[before][1] > m.start():
            continue
        if any(c.isdigit() for c in part) and any(c.islower() for c in part) and any(c.isupper() for c in part):
            found.append(("secret", *m.span()))
    return found + [("endpoint", *span) for span in endpoints]


def linked_parts(text: str, strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Weak parts that have a complementary part, weak or strong, within reach in their section.

    Parts that overlap do not complete each other.
    """
    weak = _weak(text)
    if not weak:
        return []
    breaks = [m.start() for m in SECTION.finditer(text)]
    # Where the parts of each role start and end, both in rising order.
    sections: dict[tuple[int, str], tuple[list[int], list[int]]] = {}
    for kind, start, end in [*weak, *strong]:
        starts, ends = sections.setdefault((bisect_left(breaks, start), ROLES.get(kind, kind)), ([], []))
        starts.append(start)
        ends.append(end)
    for edges in sections.values():
        for places in edges:
            places.sort()

    def near(section: int, role: str, start: int, end: int) -> bool:
        starts, ends = sections.get((section, role), ([], []))
        behind, before = bisect_left(starts, end), bisect_right(ends, start) - 1
        return (behind < len(starts) and starts[behind] <= end + REACH) or (before >= 0 and ends[before] >= start - REACH)

    taken = {(start, end) for _, start, end in strong}
    return [(kind, start, end) for kind, start, end in weak if (start, end) not in taken
            and any(near(bisect_left(breaks, start), other, start, end) for other in COMPLEMENTS[kind])]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans of secrets by start, then kind."""
    assigned = ":" in text or "=" in text
    found = _strong(text, assigned)
    # Without these signs a text has no weak identifier or endpoint; only an access key can then complete a secret.
    if assigned or any(kind == "access" for kind, *_ in found):
        found += linked_parts(text, found)
    return in_order(found, KINDS) if found else found


def parts_to_mask(text: str) -> list[tuple[str, int, int]]:
    """Spans that must not stay in a text, all of the kind ``secret``; addresses and user names may stay."""
    return [("secret", start, end) for kind, start, end in find_secrets(text) if kind not in ("identifier", "endpoint")]


def secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and the ``spans`` of secrets in its whole text (none for a NULL text)."""
    return map_texts(docs, text, [id_col], SPANS_SCHEMA, lambda t: (find_secrets(t),))

"""Personal data: anchors found in one pass, then grown to whole items by local parsers.

An Aho-Corasick automaton runs over each text once and reports anchors: at-signs, digits,
plus signs before digits, URL schemes and cues such as ``iban`` or ``token``. At each anchor
a small parser grows the item to its boundaries and checks it (domain labels, byte values,
card and account check digits). Text without anchors costs nothing more.

Kinds, always reported in this order:

* ``email``    local part, ``@`` and a domain of two labels or more
* ``ip``       four dotted numbers of at most 255
* ``card``     13 to 19 digits, single spaces or dashes between them, that pass the Luhn check
* ``phone``    ``+`` and 9 to 15 digits with spaces, dots, dashes or brackets between them
* ``account``  an IBAN with right check digits after the word IBAN; the user and password in a URL
* ``secret``   16 or more characters of a key, token or password given after such a word
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "account", "secret")
SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "apikey", "api-key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])", re.IGNORECASE)
_IBAN_LENGTHS = {country: int(length) for length, countries in (line.split(":") for line in """\
15:NO
16:BE
18:DK FI FK FO GL NL SD
19:MK SI
20:AT BA EE KZ LT LU MN XK
21:CH HR LI LV
22:BG BH CR DE GB GE IE ME RS VA
23:AE GI IL IQ OM SO TL
24:AD CZ ES MD PK RO SA SE SK TN VG
25:LY PT ST
26:IS TR
27:BI DJ FR GR IT MC MR SM
28:AL AZ BY CY DO GT HN HU LB NI PL SV
29:BR EG PS QA UA
30:JO KW MU YE
31:MT SC
32:LC
33:RU""".splitlines()) for country in countries.split()}
_USERINFO = re.compile(r"([^\s/@:]+:[^\s/@]+)@")
_SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}["']?([A-Za-z0-9_+/=-]{16,})""")

Span = tuple[int, int, int]


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for word, parser in [("@", "at"), ("+", "plus"), ("://", "scheme"), ("iban", "iban"), ("IBAN", "iban"),
                         *((form, "cue") for cue in SECRET_CUES for form in (cue, cue.upper(), cue.capitalize()))]:
        automaton.add_word(word, (parser, len(word)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    """Whether the check digits of an IBAN are right (remainder 1 modulo 97)."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def iban_length(item: str) -> int:
    """How many characters of ``item``, an IBAN and perhaps words after it, are the IBAN; 0 if the check digits are wrong.

    The length that the country prescribes is tried first, then all others that end before a space, the longest first.
    """
    ends = [m.start() for m in re.finditer(" |$", item)]
    accounts = [(end, item[:end].replace(" ", "").upper()) for end in reversed(ends)]
    prescribed = _IBAN_LENGTHS.get(item[:2].upper())
    accounts.sort(key=lambda account: len(account[1]) != prescribed)
    return next((end for end, account in accounts if len(account) >= 15 and iban_valid(account)), 0)


def find_personal(text: str) -> Iterator[Span]:
    """All items of a text as (kind index, start, end) in code points, in no fixed order."""
    done = [0] * len(KINDS)  # where the last item looked at ended, per kind
    for last, (parser, length) in _anchors().iter(text):
        start = last + 1 - length
        if parser == "digit":
            if start >= done[1]:
                yield from _addresses(text, start, done)
            if start >= done[2] and (found := _DIGITS.match(text, start)):
                done[2] = found.end()
                digits = re.sub("[^0-9]", "", found.group()) if found.end() - start < 40 else ""
                if 13 <= len(digits) <= 19 and luhn(digits):
                    yield 2, start, found.end()
        elif parser == "at":
            left = start
            while left > done[0] and text[left - 1] in _LOCAL:
                left -= 1
            if left < start and (found := _DOMAIN.match(text, start + 1)):
                done[0] = found.end()
                yield 0, left, found.end()
        elif parser == "plus":
            if start >= done[3] and (found := _PHONE.match(text, start)):
                done[3] = found.end()
                if 9 <= sum(map(str.isdigit, found.group())) <= 15:
                    yield 3, start, found.end()
        elif parser == "scheme":
            if found := _USERINFO.match(text, last + 1):
                yield 4, *found.span(1)
        elif parser == "iban":
            if (found := _IBAN.match(text, last + 1)) and (size := iban_length(found.group(1))):
                yield 4, found.start(1), found.start(1) + size
        elif (found := _SECRET.match(text, last + 1)) and found.start(1) >= done[5]:
            done[5] = found.end(1)
            if re.search("[0-9]", found.group(1)):
                yield 5, *found.span(1)


def _addresses(text: str, start: int, done: list[int]) -> Iterator[Span]:
    """IP addresses in a run of dotted numbers: four numbers at a time, from the left."""
    run = _DOTTED.match(text, start)
    done[1] = run.end()
    numbers = run.group().split(".") if "." in run.group() else []
    for k in range(0, len(numbers) - 3, 4):
        four = numbers[k:k + 4]
        end = start + sum(map(len, four)) + 3
        if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in four):
            yield 1, start, end
        start = end + 1


def mask_spans(text: str, spans: list[Span]) -> str:
    """The text with every item replaced by its kind in brackets; overlapping items become one."""
    parts, at = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in spans):
        end = -end
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def add_personal_spans(documents: DataFrame, masked: str | None = None, column: str = "personal") -> DataFrame:
    """Add ``column``: the items of each whole ``text`` as an array of (kind, start, end).

    Items are ordered by kind as listed above, then by start; positions count code points and
    the end is exclusive. Null and empty texts have none. With ``masked``, a column of that name
    (``text`` itself may be replaced) gets the text with its items masked. Existing columns of
    these names are replaced, all others kept. One pass, no shuffle.
    """
    kept = [f for f in documents.schema if f.name not in (column, masked)]
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches):
        for batch in batches:
            found, texts = [], []
            for text in batch.column("text"):
                text = text.as_py()
                spans = sorted(set(find_personal(text))) if text else []
                found.append([{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans])
                if masked:
                    texts.append(mask_spans(text, spans) if spans else text)
            out = batch.select([f.name for f in kept]).append_column(column, pa.array(found, spans_type))
            yield out.append_column(masked, pa.array(texts, pa.string())) if masked else out

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    schema.append(f"`{column}` array<struct<kind:string,start:int,end:int>>")
    return documents.mapInArrow(find, ", ".join(schema + ([f"`{masked}` string"] if masked else [])))

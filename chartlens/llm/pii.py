"""Personal data found by anchors.

An Aho-Corasick automaton passes over each text once and stops at cues: at-signs,
plus signs, digits, the ``://`` of a scheme, and names of identifiers.  A small
parser for each cue then reads to the left and right of it, finds the exact
bounds and checks them.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlens.llm.staging import add_fields

BASE_KINDS = ("email", "ip", "card", "phone")
#: Further kinds: international bank account numbers, user names with passwords
#: in addresses, and keys or passwords given after their name.
KINDS = (*BASE_KINDS, "iban", "login", "secret")
_ORDER = {kind: i for i, kind in enumerate(KINDS)}

#: Names after which an identifier or secret follows, and how it is read.
IDENTIFIER_CUES = {
    "iban": "iban", "password": "password", "passwd": "password", "secret": "password",
    "token": "key", "api_key": "key", "apikey": "key", "access_key": "key",
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_DIGITS = re.compile(r"[0-9]+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: How far after its name, or after another one, an account number may start.
_IBAN_REACH = 64
_LOGIN = re.compile(r"([^\s/?#@:\"'<>]{1,256}:[^\s/?#@\"'<>]{1,256})@")
_KEY = re.compile(r"[\"']?\x20{0,2}[:=]\x20{0,2}[\"']?([A-Za-z0-9+/_=.-]{16,})")
#: In quotes anything is a password; else it ends before a space or closing mark,
#: and needs a digit or sign that sets it apart from a word.
_PASSWORD = re.compile(
    r"[\"']?\x20{0,2}[:=]\x20{0,2}(?:\"([^\"\n]{4,256})\"|'([^'\n]{4,256})'"
    r"|[\"']?(?![a-z]{2,9}://)(?=[^\s\"'<>]{0,255}(?:[0-9#$%&*+@^~]|[!?][^\s\"'<>]))([^\s\"'<>]{3,255}[^\s\"'<>.,;:?)\]}]))"
)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _iban_valid(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _next_iban(text: str, at: int) -> tuple[int, int] | None:
    """Bounds of the first account number with a right checksum that starts within reach."""
    last = at + _IBAN_REACH
    while (m := _IBAN.search(text, at, last + 42)) and m.start() <= last:
        end = m.end()
        while end > m.start():  # capitals that follow it may look like its last groups
            if _iban_valid(text[m.start() : end]):
                return m.start(), end
            end = text.rfind(" ", m.start(), end)
        at = m.start() + 1
    return None


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue in ("@", "+", "://", *"0123456789"):
        found.add_word(cue, ("0" if cue.isdigit() else cue, len(cue)))
    for name, cue in IDENTIFIER_CUES.items():
        for form in {name, name.upper(), name.capitalize()}:
            found.add_word(form, (cue, len(form)))
    found.make_automaton()
    return found


def find_personal_data(text: str | None) -> list[Span]:
    """All spans ``(kind, start, end)`` in code points, by start, then kind.

    Of one kind, spans don't overlap, and the leftmost wins; spans of different
    kinds may overlap.  A null text has none.
    """
    spans: list[Span] = []
    if not text:
        return spans
    done = dict.fromkeys(KINDS, 0)
    run_end = 0  # of the digits read last

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (cue, size) in _automaton().iter(text):
        at = last - size + 1
        if cue == "0":
            if at < run_end:
                continue
            run_end = _DIGITS.match(text, at).end()
            if at >= done["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 14 <= len(digits) <= 19 and luhn(digits))
        elif cue == "@":
            start, least = at, done["email"]
            while start > least and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif cue == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= sum(map(str.isdigit, m[0])) <= 15)
        elif cue == "://":
            if m := _LOGIN.match(text, last + 1):
                take("login", m.start(1), m.end(1), True)
        elif cue == "iban":
            at = max(last + 1, done["iban"])
            while bounds := _next_iban(text, at):
                take("iban", *bounds, True)
                at = bounds[1]
        elif cue == "password":
            if (m := _PASSWORD.match(text, last + 1)) and m.start(m.lastindex) >= done["secret"]:
                take("secret", *m.span(m.lastindex), True)
        elif (m := _KEY.match(text, last + 1)) and m.start(1) >= done["secret"]:
            take("secret", m.start(1), m.end(1), any(map(str.isdigit, m[1])))
    spans.sort(key=lambda s: (s[1], _ORDER[s[0]]))
    return spans


def redact(text: str | None, spans: list[Span]) -> str | None:
    """``text`` with each span replaced by its kind in brackets, such as ``[EMAIL]``.
    Overlapping spans become one, named after the first."""
    if text is None or not spans:
        return text
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``, an array of ``kind, start, end`` for each row.

    Positions count code points, ends are exclusive.  Null and empty texts get an
    empty array.  A column named ``spans`` in ``docs`` is replaced.
    """

    def run(texts: pa.Array) -> pa.Array:
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in find_personal_data(t.as_py())] for t in texts]
        spans = pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
        return pa.StructArray.from_arrays([spans], names=["spans"])

    return add_fields(docs, run, {"spans": "array<struct<kind: string, start: bigint, end: bigint>>"}, docs[text])


def spans_text(spans, kinds: tuple[str, ...] = KINDS):
    """``kind:start:end`` of the spans of these kinds, joined by commas."""
    named = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(named, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars`` to match.

    Rows without any are returned as they are, with their old ``n_chars``.
    """

    def run(texts: pa.Array, sizes: pa.Array) -> pa.Array:
        old = texts.to_pylist()
        new = [redact(t, find_personal_data(t)) for t in old]
        lengths = [n if a == b else len(b) for a, b, n in zip(old, new, sizes.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(lengths, pa.int64())], names=["text", "n_chars"])

    found = add_fields(docs, run, {"text": "string", "n_chars": "bigint"}, docs["text"], docs["n_chars"])
    return found.select(*[f"`{c}`" for c in docs.columns])

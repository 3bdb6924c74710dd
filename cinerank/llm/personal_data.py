"""Personal data in texts: e-mail, IP, card and phone numbers, account numbers, logins in web addresses.

One Aho-Corasick pass over a text finds the anchors (at-signs, plus signs,
schemes, digits and account cues). At each anchor a small deterministic parser
expands to the boundaries of the value and validates it, so nothing is parsed
where no anchor stands.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.texts import SPANS, EachText, add_fields, quoted, struct_function

#: In the order in which spans are reported.
KINDS = ("email", "ip", "card", "phone", "account", "login")
CUES = ("account number", "account no", "iban", "passport number", "social security number", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"[ :#=.]{1,3}((?:[A-Z]{2})?[0-9](?:[ -]?[0-9A-Z]){4,32})(?![0-9A-Za-z])")
_LOGIN = re.compile(r"[^\s/?#@:<>\"']+:[^\s/?#@<>\"']+@[A-Za-z0-9.-]+")


@cache
def _anchors() -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for mark in ("@", "+", "://"):
        machine.add_word(mark, mark)
    for digit in "0123456789":
        machine.add_word(digit, "digit")
    for cue in CUES:
        machine.add_word(cue, cue)
    machine.make_automaton()
    return machine


def _lower(text: str) -> str:
    """``text`` with A to Z in lower case; every character keeps its place."""
    return text.encode("utf-8", "replace").lower().decode()


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _octets(value: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))


def _account(value: str) -> bool:
    """An IBAN with right check digits, or 6 to 20 digits."""
    plain = value.replace(" ", "").replace("-", "")
    if plain[:2].isalpha():
        return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return plain.isdigit() and 6 <= len(plain) <= 20


def _account_end(value: str) -> int:
    """Length of the longest valid account number at the start of ``value`` that ends where a word ends; 0 if none."""
    while value and not _account(value):
        value = value[: max(value.rfind(" "), value.rfind("-"), 0)]
    return len(value)


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every find, by kind, then start; positions count code points."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)  # where the next match of a kind may start
    for last, anchor in _anchors().iter(_lower(text)):
        if anchor == "digit":
            if last >= free["ip"]:
                if match := _IP.match(text, last):
                    free["ip"] = match.end()
                    if _octets(match[0]):
                        found["ip"].append(match.span())
                else:
                    free["ip"] = _DIGITS.match(text, last).end()
            if last >= free["card"]:
                free["card"] = last + 1
                if match := _CARD.match(text, last):
                    free["card"] = match.end()
                    if 13 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
                        found["card"].append(match.span())
        elif anchor == "@":
            start = last
            while start > free["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (match := _DOMAIN.match(text, last + 1)):
                free["email"] = match.end()
                found["email"].append((start, match.end()))
        elif anchor == "+":
            if last >= free["phone"] and (match := _PHONE.match(text, last)):
                free["phone"] = match.end()
                if 9 <= len(_digits(match[0])) <= 15:
                    found["phone"].append(match.span())
        elif anchor in CUES:
            inside = text[max(last - len(anchor), 0) : last + 1 - len(anchor)].isalnum()  # of another word
            if not inside and last >= free["account"] and (match := _ACCOUNT.match(text, last + 1)) and (length := _account_end(match[1])):
                free["account"] = match.start(1) + length
                found["account"].append((match.start(1), free["account"]))
        elif last >= free["login"] and (match := _LOGIN.match(text, last + 1)):
            free["login"] = match.end()
            found["login"].append(match.span())
    return [(kind, *span) for kind in KINDS for span in found[kind]]


def _masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _spans(text: str) -> tuple:
    return ([{"kind": k, "start": s, "end": e} for k, s, e in personal_spans(text)],)


def _mask_all(texts: list):
    return ((text and _masked(text, personal_spans(text)),) for text in texts)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of kind, start and end (exclusive), in code points.

    A null or empty text has no spans; very long ones are searched whole. Every row is answered by itself, so
    repeated rows get equal spans. A column named ``spans`` is replaced.
    """
    return add_fields(docs, struct_function(EachText(_spans), {"spans": SPANS})(F.col(quoted(text))), ["spans"])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each find in ``text`` replaced by its kind in brackets; a null text stays null.

    Of overlapping finds, the first and longest names the replacement.
    """
    masked = struct_function(_mask_all, {text: "string"})(F.col(quoted(text)))
    return add_fields(docs, masked, [text]).select(*map(quoted, docs.columns))

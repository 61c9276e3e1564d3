"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value is recognised by its form and, where it has one, by its rule: card
numbers by their check digit, internet addresses by their range, dates by the
calendar.  It is then replaced by another value of the same form, chosen by a
keyed permutation (a Feistel network over the values of that form).  Equal
values therefore get equal pseudonyms in all documents, different values get
different ones, and whoever has the key can reverse them.

A card number may stand next to other digits.  Usual ways of writing a value are
looked for first, then card numbers in any other groups of digits.  Where digits
of two neighbours happen to form a valid card number as well (one chance in ten
for each way to cut them), they may be cut there, also when reversing.

Defined results for odd input: a null text stays null; texts without such values
are returned unchanged; repeated rows get equal results; further input columns
are ignored.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from stay_analytics.llm.text import map_documents

ROUNDS = 8
FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
DAYS = datetime.date(2100, 1, 1).toordinal() - FIRST_DAY

PATTERN = re.compile(
    r"(?P<email>(?<![\w.+%-])[\w.+%-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-]))"
    r"|(?P<address>(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\w]|\.\d))"
    r"|(?P<date>(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!\w|[/.-]\d))"
    r"|(?P<card>(?<![\w+.-])(?:\d{13,19}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}|\d{6}(?P=gap)\d{4,5}))(?!\w))"
    r"|(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|(?<=[ .-])\d{2,4}[ .-]|\d{3}[.-])\d{3}[ .-]?\d{4}(?!\w))"
    r"|(?P<dialled>(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w))"
)
DIGITS = re.compile(r"\d+")
#: Digits in any groups, which may hold a card number that is written in an unusual way.
DIGIT_GROUPS = re.compile(r"(?<![\w+.-])\d+(?!\w)(?:[ -]\d+(?!\w))*")


def _may_hold(text: str) -> bool:
    """Every value has a digit or an @; looking for these is much cheaper than the pattern."""
    return "@" in text or any(digit in text for digit in "0123456789")


def permute(value: int, size: int, key: bytes, kind: str, reverse: bool = False) -> int:
    """Keyed permutation of the integers below ``size``.

    A Feistel network permutes the next even power of two; results outside the
    range are permuted again until they fall inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    steps = range(ROUNDS)[:: -1 if reverse else 1]

    def mix(part: int, step: int) -> int:
        data = f"{kind}:{size}:{step}:{part}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=key, digest_size=(half + 7) // 8 or 1).digest()) & mask

    while True:
        left, right = value >> half, value & mask
        for step in steps:
            if reverse:
                left, right = right ^ mix(left, step), left
            else:
                left, right = right, left ^ mix(right, step)
        value = left << half | right
        if value < size:
            return value


def check_digit(payload: str) -> str:
    """The last digit that makes a card number valid."""
    total = 0
    for place, digit in enumerate(reversed(payload)):
        double = int(digit) * (2 if place % 2 == 0 else 1)
        total += double - 9 if double > 9 else double
    return str(-total % 10)


class Pseudonymiser:
    """Replaces values under one secret key (1 to 64 bytes)."""

    def __init__(self, key: bytes, reverse: bool = False):
        self.key, self.reverse = key, reverse

    def _permute(self, value: int, size: int, kind: str) -> int:
        return permute(value, size, self.key, kind, self.reverse)

    def _letters(self, text: str, kind: str) -> str:
        """Permute the ASCII letters and digits of a text, each within its kind."""
        alphabets = []
        for char in text:
            known = [a for a in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if char in a]
            alphabets.append(known[0] if known else char)
        value, size = 0, 1
        for char, alphabet in zip(text, alphabets, strict=True):
            value, size = value * len(alphabet) + alphabet.index(char), size * len(alphabet)
        value = self._permute(value, size, kind)
        out = []
        for alphabet in reversed(alphabets):
            value, place = divmod(value, len(alphabet))
            out.append(alphabet[place])
        return "".join(reversed(out))

    def _digits(self, text: str, kind: str) -> str:
        """Permute all digits of a text; what stands between them stays."""
        digits = iter(self._letters(re.sub(r"\D", "", text), kind))
        return re.sub(r"\d", lambda _: next(digits), text)

    def email(self, text: str) -> str:
        name, _, domain = text.partition("@")
        return f"{self._letters(name, 'email')}@{domain}"

    def address(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = self._permute(int.from_bytes(bytes(parts)), 1 << 32, "address")
        return ".".join(map(str, value.to_bytes(4)))

    def date(self, text: str) -> str | None:
        form = "%Y-%m-%d" if text[4] == "-" else f"%d{text[2]}%m{text[2]}%Y"
        for layout in (form, form.replace("%d/%m", "%m/%d")):
            try:
                day = datetime.datetime.strptime(text, layout).date().toordinal() - FIRST_DAY
            except ValueError:
                continue
            if not 0 <= day < DAYS:
                return None
            while True:
                day = self._permute(day, DAYS, layout)
                new = datetime.date.fromordinal(FIRST_DAY + day)
                # A month-first date stays one that cannot be read day first.
                if layout == form or new.day > 12:
                    return new.strftime(layout)
        return None

    def card(self, text: str) -> str | None:
        digits = re.sub(r"\D", "", text)
        if check_digit(digits[:-1]) != digits[-1]:
            return None
        payload = self._letters(digits[:-1], "card")
        new = iter(payload + check_digit(payload))
        return re.sub(r"\d", lambda _: next(new), text)

    def social(self, text: str) -> str:
        return self._digits(text, "social")

    def phone(self, text: str) -> str:
        code = re.match(r"\+\d{1,3}(?=\D)", text)
        start = code.end() if code else 0
        return text[:start] + self._digits(text[start:], "phone")

    dialled = phone

    def _usual_values(self, line: str) -> Iterator[tuple[int, int, str]]:
        at = 0
        while found := PATTERN.search(line, at):
            act: Callable[[str], str | None] = getattr(self, found.lastgroup)
            new = act(found.group())
            if new is None:
                at = found.start() + 1  # another value may begin inside
            else:
                at = found.end()
                yield found.start(), at, new

    def _regrouped_cards(self, line: str, groups: list[tuple[int, int]]) -> Iterator[tuple[int, int, str]]:
        """Valid card numbers that start or end these groups of digits, then those of the groups left; longer ones first."""
        first, last = 0, len(groups)
        while first < last:
            spans = {(first, k) for k in range(first + 1, min(first + 19, last) + 1)}
            spans |= {(k, last) for k in range(max(first, last - 19), last)}
            sized = [(sum(end - start for start, end in groups[a:b]), a, b) for a, b in spans]
            for _, a, b in sorted((s for s in sized if 13 <= s[0] <= 19), key=lambda s: (-s[0], s[1])):
                start, end = groups[a][0], groups[b - 1][1]
                if new := self.card(line[start:end]):
                    yield start, end, new
                    first, last = (b, last) if a == first else (first, a)
                    break
            else:
                return

    def _rewrite_line(self, line: str) -> tuple[str, int]:
        values = list(self._usual_values(line))
        begins, ends = [0, *(end for _, end, _ in values)], [*(start for start, _, _ in values), len(line)]
        for begin, end in zip(begins, ends, strict=True):
            for run in DIGIT_GROUPS.finditer(line, begin, end):
                groups = [group.span() for group in DIGITS.finditer(line, *run.span())]
                values += self._regrouped_cards(line, groups)
        at, out = 0, []
        for start, end, new in sorted(values):
            out += line[at:start], new
            at = end
        return "".join([*out, line[at:]]), len(values)

    def rewrite(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced."""
        if not _may_hold(text):
            return text, 0
        lines = [self._rewrite_line(line) if _may_hold(line) else (line, 0) for line in text.split("\n")]
        return "\n".join(line for line, _ in lines), sum(count for _, count in lines)


def pseudonymise(docs: DataFrame, key: bytes, reverse: bool = False) -> DataFrame:
    """``doc_id``, the rewritten ``text`` and ``n_replaced``, one row per input row."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = Pseudonymiser(key, reverse)
        for batch in batches:
            done = [(None, 0) if t is None else names.rewrite(t) for t in batch["text"]]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "text": [t for t, _ in done], "n_replaced": [n for _, n in done]}
            )

    return map_documents(docs.select("doc_id", "text"), rewrite, "doc_id long, text string, n_replaced long")

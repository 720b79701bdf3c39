"""Keyed, format-preserving surrogate values for individual entities."""

import hmac
import random
import re
import string
import unicodedata
from collections.abc import Mapping, Sequence

from cdrwatch.llm.entities import (
    FORMAT_INSENSITIVE_KINDS,
    STREET_WORD,
    iban_remainder,
    luhn_remainder,
)
from cdrwatch.llm.persons import GENDERS

# Characters are replaced within their class, which preserves a word's script and vowel/consonant pattern.
VOWELS = ("aeiou", "аеиоуыэюя", "αεηιουω")
CONSONANTS = ("bcdfghjklmnpqrstvwxyz", "бвгджзклмнпрстфхцчшщ", "βγδζθκλμνξπρστφχψ")
CHAR_CLASSES = (string.digits, *VOWELS, *CONSONANTS)
HEX_CHAR_CLASSES = (string.digits, "abcdef")
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# After this many attempts, the exact format is considered saturated and other formats of the same kind are tried.
MAX_SAME_FORMAT_ATTEMPTS = 15
# Suffixes used to classify a given name as female when no title indicates its gender.
FEMALE_ENDINGS = ("a", "e", "y", "а", "я", "α", "η")


def _replacement_chars(char: str, char_classes: Sequence[str]) -> str:
    """Return possible replacements for `char`: its class, or nearby code points of the same script and category."""
    if not char.isalnum():
        return char
    base_char = unicodedata.normalize("NFD", char)[0]
    if char_class := next(
        (char_class for char_class in char_classes if base_char in char_class), None
    ):
        return char_class

    def classify(other: str) -> tuple[str, str]:
        return unicodedata.category(other), unicodedata.name(other, "?").split()[0]

    block = ord(char) & ~0x7F
    return "".join(
        other
        for other in map(chr, range(block, block + 0x80))
        if classify(other) == classify(char)
    )


def _scramble(
    value: str, rng: random.Random, char_classes: Sequence[str] = CHAR_CLASSES
) -> str:
    return "".join(rng.choice(_replacement_chars(char, char_classes)) for char in value)


def _generate_same_format(kind: str, value: str, rng: random.Random) -> str:
    if kind == "ipv4":
        return ".".join(
            str(rng.choice(OCTET_RANGES[len(octet)])) for octet in value.split(".")
        )
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_scramble(address, rng)}.{tld}"
    if kind == "card":
        payload = value[0] + _scramble(value[1:-1], rng)
        return payload + str(
            (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
        )
    if kind == "iban":
        account = _scramble(value[4:], rng)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    if kind == "street":
        parts = STREET_WORD.split(value)
        parts[::2] = (_scramble(part, rng) for part in parts[::2])
        return re.sub(r"\b0", str(rng.randint(1, 9)), "".join(parts))
    if kind == "phone" and value[0] != "0":
        return str(rng.randint(1, 9)) + _scramble(value[1:], rng)
    is_hex = kind in ("ipv6", "mac") or (
        kind == "secret" and set(value) <= set(string.hexdigits)
    )
    return _scramble(value, rng, HEX_CHAR_CLASSES if is_hex else CHAR_CLASSES)


def _generate_same_kind(kind: str, value: str, rng: random.Random, n_extra: int) -> str:
    """Generate a valid value of this kind in any format. Variable-length kinds get `n_extra` more characters."""
    if kind == "ipv4":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind in ("ipv6", "mac"):
        return _scramble(value, rng, ["".join(HEX_CHAR_CLASSES)])
    if kind in ("phone", "card", "ssn", "iban"):
        return _generate_same_format(kind, value, rng)
    pos = next(
        i
        for i, char in enumerate(value)
        if (char.isdigit() if kind == "street" else char.isalnum())
    )
    return _generate_same_format(
        kind, value[:pos] + value[pos] * n_extra + value[pos:], rng
    )


def _unicode_script(word: str) -> str:
    return unicodedata.name(word[0], "?").split()[0]


class SurrogateGenerator:
    """Generate surrogates deterministically from the key, the entity and the attempt number."""

    def __init__(
        self, key: bytes, given_names: Mapping[tuple[str, str], Sequence[str]]
    ):
        self.key = key
        self.next_name = {}
        self.pools = {
            (_unicode_script(pool[0]), gender): pool
            for (_, gender), pool in given_names.items()
            if pool
        }
        # Map each script/gender pool through a keyed cyclic permutation, so no two names share a surrogate.
        for pool in given_names.values():
            cycle = sorted(
                {name.lower() for name in pool} - self.next_name.keys(),
                key=self._digest,
            )
            if len(cycle) < 2:
                raise ValueError(
                    "Each script and gender needs two given names of its own at least"
                )
            self.next_name |= zip(cycle, cycle[1:] + cycle[:1])

    def _digest(self, message: str) -> bytes:
        return hmac.digest(self.key, message.encode(), "sha256")

    def _blend(
        self, name: str, gender: str | None, rng: random.Random, n_extra: int
    ) -> str:
        """Generate a new given name from prefixes and one suffix of known names of the same script and gender."""
        pool = self.pools.get(
            (
                _unicode_script(name),
                gender or ("female" if name.endswith(FEMALE_ENDINGS) else "male"),
            )
        )
        if not pool:
            return _generate_same_kind("surname", name, rng, n_extra)
        candidate = (
            "".join(rng.choice(pool)[: rng.randint(2, 4)] for _ in range(1 + n_extra))
            + rng.choice(pool)[-3:]
        )
        return (
            self._blend(name, gender, rng, n_extra + 1)
            if candidate.lower() in self.next_name
            else candidate.lower()
        )

    def propose(self, kind: str, value: str, attempt: int = 0) -> str:
        """Return a surrogate of the same kind and format. Card numbers and IBANs keep their checksum validity.

        `attempt` starts at the index of the entity's gender, as inferred from the corpus, and increases by
        `len(GENDERS)` on each retry.
        """
        if kind == "given_name":
            return self.next_name[value]
        retries, gender_idx = divmod(attempt, len(GENDERS))
        rng = random.Random(self._digest(f"{kind}:{retries}:{value}"))
        n_extra = retries // MAX_SAME_FORMAT_ATTEMPTS
        if kind == "rare_name":
            return self._blend(value, GENDERS[gender_idx], rng, n_extra)
        return (
            _generate_same_kind(kind, value, rng, n_extra)
            if n_extra
            else _generate_same_format(kind, value, rng)
        )


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Apply the mention's punctuation and capitalization to the surrogate, as far as its format allows."""
    if kind not in FORMAT_INSENSITIVE_KINDS and list(map(str.isalnum, mention)) != list(
        map(str.isalnum, surrogate)
    ):
        return (
            surrogate.upper()
            if mention.isupper()
            else surrogate if mention.islower() else surrogate.title()
        )
    surrogate_chars = filter(str.isalnum, surrogate)

    def replace_char(old: str) -> str:
        new = next(surrogate_chars) if old.isalnum() else old
        return new.upper() if old.isupper() else new

    return "".join(map(replace_char, mention))

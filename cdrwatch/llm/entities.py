"""Detect personally identifiable information (PII) in a single text."""

import ipaddress
import itertools
import math
from collections.abc import Collection, Iterator
from typing import NamedTuple

import regex

from cdrwatch.llm.persons import (
    CAPITALISED,
    PARTICLE,
    POSSIBLE_NAME,
    TITLES,
    find_name_roles,
)

SECRET_NAMES = (
    "token|secret|password|passwd|passphrase|(?:api|access|secret|private)[_-]?key"
)
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
SECRET_LABEL = rf"""(?i:{SECRET_NAMES})["']?\s*+[=:]"""

# Street types follow the name in English, precede it in French and Spanish, and are a suffix in German.
STREET_TYPES_AFTER_NAME = "Street|Road|Avenue|Lane|Drive|Boulevard"
STREET_TYPES_BEFORE_NAME = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida"
STREET_COMPOUND_SUFFIXES = "straße|strasse|gasse|allee"
STREET_NAME = rf"{CAPITALISED}(?: {CAPITALISED}){{0,2}}"
HOUSE_NUMBER = "[1-9][0-9]{0,4}[A-Za-z]?"

# The `value` group captures the span to replace. When matches overlap, the kind listed first takes precedence.
PATTERNS = {
    kind: regex.compile(pattern)
    for kind, pattern in {
        "secret": rf"""{SECRET_LABEL}\s*+(?:(?P<quote>["'])(?P<value>(?:\\.|(?!(?P=quote)).){{6,}}+)(?P=quote)"""
        rf"""|["']?(?P<value>(?P<bare>(?:(?!{SECRET_LABEL})[^\s"']){{6,}}+)))"""
        r"|://[^\s/:@]++:(?P<value>[^\s/@]++)@",
        "web_token": r"(?:\beyJ[\w-]{8,}+(*SKIP)\.(?=eyJ)|\G(?!\A)\.(?=[\w-]{16}))(?P<value>[\w-]++)",
        # Only the first `sk-` in a word looks ahead for a digit, so a word with many of them is still scanned once.
        "key": r"\bA[KS]IA(?P<value>[0-9A-Z]{16})\b"
        r"|\b(?:gh[pousr]_|xox[abp]-|sk-(?=[0-9A-Za-z])(?<!\bsk-(?=[0-9A-Za-z])[\w-]*?sk-)(?=[\w-]*?[0-9]))"
        r"(?P<value>[0-9A-Za-z][\w-]{15,}+)"
        r"|(?:\bBearer|: Basic) ++(?P<value>[\w.~+/-]{15,}\w)",
        "email": r"(?<![\w.%+-])[.%+-]*+(?P<value>\w[\w.%+-]*+@(?:[\w-]++\.)+\p{L}{2,})",
        "iban": r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        "mac": r"(?<![\w:-])(?P<value>[0-9A-Fa-f]{2}([:-])(?:[0-9A-Fa-f]{2}\2){4}[0-9A-Fa-f]{2})(?![:-]?\w)",
        "ipv6": r"(?<![\w:])(?P<value>(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        "ipv4": rf"(?<![0-9]\.?)(?P<value>(?:{OCTET}\.){{3}}{OCTET})(?!\.?[0-9])",
        "card": r"(?<!\w|[0-9]\.)(?P<value>[0-9]{4}([ -]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4}"
        r"|[0-9]{4}[ -]?[0-9]{6}[ -]?[0-9]{4,5})(?!\w)",
        "ssn": r"(?<![\w-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?\w)",
        "phone": r"(?:(?<![\w+])(?:\+?1[ .-]?)?(?P<value>(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})"
        r"|(?<![\w+]|[0-9][.,-])0(?P<value>[1-9][0-9]{1,3}\)?[ -][0-9]{3,4}[ -]?[0-9]{3,4}|[1-9](?:[ .][0-9]{2}){4})"
        r"|(?<![\w+])\+(?:[17]|[0-9]{2,3}(?=[ .(-])|[0-9]{2})[ .-]?"
        r"(?P<value>\(?[0-9](?:[ .()-]{0,2}[0-9]){6,11}))(?![0-9])",
        "street": rf"\b(?P<value>{HOUSE_NUMBER} {STREET_NAME} (?:{STREET_TYPES_AFTER_NAME})"
        rf"|{HOUSE_NUMBER},? (?:{STREET_TYPES_BEFORE_NAME}) {PARTICLE}{STREET_NAME}"
        rf"|(?:(?:{STREET_TYPES_BEFORE_NAME}) {PARTICLE}{STREET_NAME},?|{CAPITALISED}(?:{STREET_COMPOUND_SUFFIXES})) {HOUSE_NUMBER})\b",
    }.items()
}
# A private key's body extends to the next marker. It consists of base64 runs, however it is indented, quoted or escaped.
KEY_BLOCK = regex.compile(
    r"(?s)BEGIN [A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)? ?----(.*?)(?=---- ?(?:(END)|BEGIN) |\Z)"
)
BASE64_RUN = regex.compile(r"\\[nrt](*SKIP)(*FAIL)|[A-Za-z0-9+/]+")
MIN_KEY_LINE_CHARS = 16
# An unquoted secret must contain a digit or symbol, to distinguish it from ordinary words and identifiers.
NON_WORD_HINT = regex.compile(r"[0-9@#%^&*~]|\w[!$?]\w")
# The parts of an address that are preserved, so that its surrogate still looks like an address.
STREET_WORD = regex.compile(
    rf"(?i)(\b(?:{STREET_TYPES_BEFORE_NAME}) {PARTICLE}|(?:\b(?:{STREET_TYPES_AFTER_NAME})|{STREET_COMPOUND_SUFFIXES})\b)"
)

# A text that doesn't match this contains no entities. The pattern is Arrow-compatible, as it runs on whole batches.
PII_PREFILTER = (
    r"[0-9@=:]|A[KS]IA|gh[pousr]_|xox[abp]-|PRIVATE KEY|eyJ|Bearer "
    rf"|(?:\p{{Lu}}\p{{Ll}}+|(?:{TITLES})\.) {PARTICLE}\p{{Lu}}"
)

# Cheap checks for a substring that each kind requires, so most texts skip the slower full pattern.
KIND_PREFILTERS = {
    "secret": regex.compile("[=:]"),
    "web_token": regex.compile("eyJ"),
    "email": regex.compile("@"),
    "street": regex.compile(
        f"{STREET_TYPES_AFTER_NAME}|(?:{STREET_TYPES_BEFORE_NAME}|{STREET_COMPOUND_SUFFIXES}) "
    ),
}

# Gendered surname suffixes. They are preserved, so that relatives share the same stem.
GENDERED_ENDING = regex.compile(
    r"(?i)(?<=\p{L}{2})(?:[оеё]ва?|ина?|[сц]к(?:ий|ая)|sk[ia]|ov[aá]?|ο[ςυ]|ης?|ας?)$"
)

# Kinds whose punctuation is only formatting and is ignored when comparing values.
FORMAT_INSENSITIVE_KINDS = frozenset({"phone", "card", "ssn", "iban", "mac"})

# Values are matched in full regardless of length, then split into entities of bounded size.
CHUNK_CHARS = 256
OPAQUE_KINDS = frozenset({"secret", "key", "key_block", "web_token"})


class Mention(NamedTuple):
    """A span of text and the normalised `value` shared by all mentions of the same entity.

    `gender` is an index into `GENDERS`, inferred from the title of a `rare_name` (an unlisted given name).
    """

    start: int
    end: int
    kind: str
    value: str
    gender: int = 0


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << (index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(account: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def _is_ipv6(value: str) -> bool:
    """Check for a valid IPv6 address with enough groups to rule out slice or scope syntax in source code."""
    try:
        return (
            bool(ipaddress.IPv6Address(value)) and sum(map(bool, value.split(":"))) >= 3
        )
    except ValueError:
        return False


VALIDATORS = {
    "iban": lambda value: len(value) >= 15 and iban_remainder(value) == 1,
    "ipv6": _is_ipv6,
    # A mistyped card number still identifies its owner, so 16-digit numbers skip the Luhn check.
    "card": lambda value: len(value) == 16
    or (value[0] == "3" and luhn_remainder(value) == 0),
    "mac": lambda value: any(map(str.isdigit, value)),
    **dict.fromkeys(OPAQUE_KINDS, lambda value: any(map(str.isalnum, value))),
}


def _split_into_mentions(
    text: str, start: int, end: int, kind: str, gender: int = 0
) -> Iterator[Mention]:
    """Yield a span as one mention, or as opaque chunks if it is long, skipping any that fail validation.

    Chunks are evenly sized because a short final chunk would have few possible surrogates.
    """
    n_chunks = math.ceil((end - start) / CHUNK_CHARS)
    kind = kind if n_chunks == 1 or kind in OPAQUE_KINDS else "secret"
    for chunk_start, chunk_end in itertools.pairwise(
        start + (end - start) * index // n_chunks for index in range(n_chunks + 1)
    ):
        characters = (
            filter(str.isalnum, text[chunk_start:chunk_end])
            if kind in FORMAT_INSENSITIVE_KINDS
            else text[chunk_start:chunk_end]
        )
        value = "".join(character.lower()[0] for character in characters)
        if kind not in VALIDATORS or VALIDATORS[kind](value):
            yield Mention(chunk_start, chunk_end, kind, value, gender)


def _find_key_blocks(text: str) -> Iterator[Mention]:
    """Yield the base64 runs of each private key, skipping its headers. Without an END marker, yield only long runs."""
    for block in KEY_BLOCK.finditer(text) if "PRIVATE KEY" in text else ():
        in_body = False
        for run in BASE64_RUN.finditer(text, *block.span(1)):
            if len(run[0]) >= MIN_KEY_LINE_CHARS or (in_body and block[2]):
                in_body = True
                yield from _split_into_mentions(text, *run.span(), "key_block")


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern in PATTERNS.items():
        if kind not in KIND_PREFILTERS or KIND_PREFILTERS[kind].search(text):
            for match in pattern.finditer(text):
                start, end = match.span("value")
                if kind == "secret" and (unquoted := match["bare"]):
                    if not NON_WORD_HINT.search(unquoted):
                        continue
                    end = start + len(unquoted.rstrip(".,;:!?)]}>"))
                yield from _split_into_mentions(text, start, end, kind)


def _find_name_mentions(text: str, given_names: Collection[str]) -> Iterator[Mention]:
    """Yield every occurrence of the names of any person recognised in the text."""
    roles = find_name_roles(text, given_names)
    for match in POSSIBLE_NAME.finditer(text) if roles else ():
        if role := roles.get(match[0].lower()):
            suffix = (
                GENDERED_ENDING.search(match[0]) if role.kind == "surname" else None
            )
            yield from _split_into_mentions(
                text,
                match.start(),
                match.start() + suffix.start() if suffix else match.end(),
                *role,
            )


def find_mentions(text: str, given_names: Collection[str]) -> list[Mention]:
    """Return the non-overlapping mentions in a text, sorted by position."""
    covered, mentions = bytearray(len(text)), []
    for candidate in (
        *_find_key_blocks(text),
        *_find_pattern_mentions(text),
        *_find_name_mentions(text, given_names),
    ):
        if not any(covered[candidate.start : candidate.end]):
            covered[candidate.start : candidate.end] = b"\1" * (
                candidate.end - candidate.start
            )
            mentions.append(candidate)
    return sorted(mentions)

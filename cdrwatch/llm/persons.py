"""Detect person names in sequences of capitalised words and classify each word's role in the name."""

from collections.abc import Collection
from typing import NamedTuple

import regex

GENDERS = (None, "female", "male")
TITLE_GENDERS = {
    **dict.fromkeys(
        "Mrs Ms Miss Mme Mlle Sra Srta Frau Madame Señora".split(), "female"
    ),
    **dict.fromkeys("Mr Sr Sir Herr Monsieur Señor".split(), "male"),
    **dict.fromkeys("Dr Prof".split()),
}
TITLES = "|".join(TITLE_GENDERS)

# Common surnames in several languages, excluding those that are also ordinary words.
COMMON_SURNAMES = frozenset(
    """Adams Allen Anderson Becker Campbell Chen Choi Clark Collins Davies Davis Dubois Dupont Durand Díaz Edwards Evans
    Fernández Ferrari Fischer Garcia García González Gupta Gómez Harris Hernández Hoffmann Huang Hughes Jackson Johnson
    Jones Khan Kim Kowalski Kumar Lee Lefebvre Lewis Li Liu Lopez López Martin Martinez Martínez Meyer Miller Mitchell
    Moore Moreau Morris Murphy Müller Nelson Nguyen Nowak Oliveira Patel Pereira Phillips Pérez Roberts Robinson
    Rodriguez Rodríguez Rossi Russo Santos Sato Schmidt Schneider Schulz Sharma Silva Singh Smith Stewart Suzuki Sánchez
    Tanaka Taylor Thompson Torres Tran Wagner Wang Watson Weber Williams Wilson Wright Wu Yang Yılmaz Zhang Zhao
    Zhou""".split()
)
# Words that are capitalised only because they start a sentence, and words that indicate a place or an organisation.
SENTENCE_STARTERS = frozenset(
    "An And As At But By Dear For From Hello Hi If In Of On The Then This To When With".split()
)
NON_PERSON_WORDS = frozenset(
    """Airport Avenue Bank Center Centre City College Company Corporation County Customer Foundation Group Hospital
    Hotel Inc Institute Lake License Ltd Madam Road School Street Team Times University""".split()
)

CAPITALISED = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
NAME_WORD = rf"(?:{CAPITALISED}|\p{{Lu}}{{3,}})\b"
PARTICLE = "(?:(?:v[ao]n(?: de[nr])?|de(?: l(?:a|os|as))?|del|du|di|da|bin) )?"
POSSIBLE_NAME = regex.compile(rf"\b{NAME_WORD}")

_WORD = rf"(?!(?:{TITLES})\b)(?P<word>{NAME_WORD})"
_NAME_SEQUENCE = regex.compile(
    rf"\b(?:(?P<title>{TITLES})\.? {PARTICLE}){{0,3}}{_WORD}(?:(?: \p{{Lu}}\.)*+ {PARTICLE}{_WORD})*+"
)
_CUE_BEFORE = regex.compile(
    r"(?i)(?<=\b(?:dear|name is|name:|author:|(?:written|signed) by|regards,|sincerely,)\s+)"
)
_CUE_AFTER = regex.compile(
    r",? (?:said|says|wrote|told|asked|replied|was born|aged [0-9]+)\b| <[^\s<>@]+@"
)
_NAME_CONNECTOR = regex.compile(r",? (?:and|met|married|with|&) ")


class NameRole(NamedTuple):
    kind: str
    gender: int = 0


def _find_name_start(words: list[str], given_names: Collection[str]) -> int | None:
    """Return the index of the first non-final word that is a known given name or precedes a common surname, if any."""
    for index, (word, next_word) in enumerate(zip(words, words[1:])):
        if word != next_word and (
            word in given_names or next_word.title() in COMMON_SURNAMES
        ):
            return index
    return None


def find_name_roles(text: str, given_names: Collection[str]) -> dict[str, NameRole]:
    """Map each lower-cased word that is part of a person's name to its role.

    A sequence of capitalised words is a name if it follows a title. A sequence of two or more words also qualifies if
    it contains a known given name or a common surname, is adjacent to a cue such as "Dear" or "said", or is linked to
    the previous name by a connector such as "and". A name always extends to the end of its sequence.
    """
    roles, prev_name_end = {}, None
    for match in _NAME_SEQUENCE.finditer(text):
        words, titles = match.captures("word"), match.captures("title")
        skip_first = not titles and words[0] in SENTENCE_STARTERS
        words = words[skip_first:]
        if not titles and len(words) < 2:
            continue
        start = 0 if titles else _find_name_start(words, given_names)
        offset = match.starts("word")[skip_first]
        if start is None and NON_PERSON_WORDS.isdisjoint(words):
            has_connector = prev_name_end is not None and _NAME_CONNECTOR.fullmatch(
                text, prev_name_end, offset
            )
            start = (
                0
                if has_connector
                or _CUE_BEFORE.match(text, offset)
                or _CUE_AFTER.match(text, match.end())
                else None
            )
        if start is None:
            continue
        gender = max(
            (GENDERS.index(TITLE_GENDERS[title]) for title in titles), default=0
        )
        for index, word in enumerate(words[start:], start):
            role = (
                NameRole("rare_name", gender)
                if index == start < len(words) - 1
                else NameRole("surname")
            )
            role = NameRole("given_name") if word.title() in given_names else role
            roles[word.lower()] = max(role, roles.get(word.lower(), role))
        prev_name_end = match.end()
    return roles

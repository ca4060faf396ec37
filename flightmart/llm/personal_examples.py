"""Synthetic training examples for the PII model, for corpora without annotations.

Fake names and credentials are injected into corpus passages, both inside a cue phrase and as standalone mentions.
The passages themselves provide negative examples of ordinary capitalised words. The templates are English only.
"""

import random
import string

from flightmart.llm.skip_chain import Entity

# Templates for person names, for credentials, and for hard negatives that resemble either.
PERSON_PHRASES = (
    *(
        "Mr. {}",
        "Mrs. {}",
        "Ms. {}",
        "Dr. {}",
        "Prof. {}",
        "Mr {}",
        "Ms {}",
        "Dr {}",
        "Dear {},",
        "Hi {},",
    ),
    *(
        "Hello {},",
        "my name is {}",
        "Name: {}",
        "Author: {}",
        "please contact {}",
        "signed by {}",
        "patient {}",
    ),
    *("Regards,\n{}\n", "Sincerely,\n{}\n", "Thanks, {}", "as {} said", "and {} wrote"),
)
SECRET_PHRASES = (
    *(
        'token = "{}"',
        "token: {}",
        "password: {}",
        "password={}",
        "the password is {}",
        'api_key = "{}"',
    ),
    *("key={}", "secret: {}", "Bearer {}"),
)
NEGATIVE_PHRASES = (
    *("{word}", "{word} {word}", "{word}-{word}", "{WORD}") * 5,
    *(
        "in {word}",
        "as {word}",
        "and {word}",
        "it is {word}",
        "by {word}",
        "a {word} {word} {word}",
        "Subject: {word}",
    ),
    *(
        "version {number}",
        "page {number}",
        "size = {number}",
        "commit {code}",
        "checksum: {code}",
        "the {code}",
    ),
    *(
        "model {word}{number}",
        "room {number}b",
        "Thanks. {word}",
        "it was said. {word}",
        "the key. {word}",
    ),
    *(
        "{WORD}!! {WORD}!!",
        "- {word}",
        "| {word} |",
        "({word})",
        "the name. {word}",
        "to contact. {word}",
    ),
)

_Insertion = list[tuple[str, str | None]]


def generate_synthetic_examples(
    passages: list[str], seed: int = 0
) -> tuple[list[str], list[list[Entity]]]:
    """Inject synthetic mentions between the words of each passage and return the texts and their entity spans."""
    rng = random.Random(seed)
    # Upper-case or title-case some passages so the model learns that capitalisation alone does not imply a name.
    case_fns = rng.choices([str, str.upper, str.title], [94, 4, 2], k=len(passages))
    examples = [
        _inject_mentions(
            case_fn(text), _generate_insertions(rng) if case_fn is str else [], rng
        )
        for case_fn, text in zip(case_fns, passages)
    ]
    return [text for text, _ in examples], [entities for _, entities in examples]


def generate_filler_passage(seed: int) -> str:
    """Generate random sentences as a fallback for corpora with too few suitable passages."""
    rng = random.Random(seed)
    words = [_random_word(rng).lower() for _ in range(12)]
    return " ".join(
        " ".join(rng.choices(words, k=rng.randint(3, 14))).capitalize() + "."
        for _ in range(12)
    )


def _generate_insertions(rng: random.Random) -> list[_Insertion]:
    insertions = [
        insertion
        for _ in range(10)
        for insertion in [_generate_negative_insertion(rng)] * rng.choice([1, 1, 2, 4])
    ]
    for _ in range(rng.randint(0, 3)):
        first_name = _random_word(rng)
        surname = _random_word(rng)
        name = rng.choice(
            [
                surname,
                f"{first_name} {surname}",
                f"{first_name} {surname}",
                f"{first_name} {surname}-{_random_word(rng)}",
            ]
        )
        insertions.append(_fill_template(rng.choice(PERSON_PHRASES), name, "person"))
        standalone_mentions = rng.choices(
            [name, surname, surname, surname.upper()], k=rng.randint(0, 3)
        )
        insertions += [[(mention, "person")] for mention in standalone_mentions]
    if rng.random() < 0.6:
        secret = _random_secret(rng)
        insertions += [_fill_template(rng.choice(SECRET_PHRASES), secret, "secret")] + [
            [(secret, "secret")]
        ] * rng.randint(0, 2)
    return insertions


def _fill_template(template: str, mention: str, kind: str) -> _Insertion:
    prefix, suffix = template.split("{}")
    return [(prefix, None), (mention, kind), (suffix, None)]


def _generate_negative_insertion(rng: random.Random) -> _Insertion:
    generators = {
        "word": _random_word,
        "WORD": lambda r: _random_word(r).upper(),
        "code": _random_secret,
        "number": lambda r: r.randrange(3000),
    }
    parts = string.Formatter().parse(rng.choice(NEGATIVE_PHRASES))
    return [
        (f"{literal}{generators[field](rng) if field else ''}", None)
        for literal, field, _, _ in parts
    ]


def _inject_mentions(
    passage: str, insertions: list[_Insertion], rng: random.Random
) -> tuple[str, list[Entity]]:
    segments: list[_Insertion] = [[(word, None)] for word in passage.split(" ")]
    for insertion in insertions:
        segments.insert(rng.randint(0, len(segments)), insertion)
    text, entities = "", []
    for segment in segments:
        for part, kind in segment:
            if kind:
                entities.append((kind, len(text), len(text) + len(part)))
            text += part
        text += " "
    return text, entities


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    ).title()


def _random_secret(rng: random.Random) -> str:
    alphabet = rng.choice(["0123456789abcdef", string.ascii_letters + string.digits])
    return "".join(rng.choices(alphabet, k=rng.choice([6, 10, 18, 30, 38]))) + "a7"

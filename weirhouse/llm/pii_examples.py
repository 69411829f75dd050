"""Generate synthetic span model training data for unannotated corpora.

Synthetic PII and hard negatives (harmless lookalikes) are inserted between words from the corpus.
All values are randomly generated and are not taken from real people.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random

from weirhouse.llm.pii_patterns import Span, passes_luhn

# Templates by PII kind. Angle brackets delimit the entity, and the rest is context. '#' is a
# random digit, and a name in braces is a placeholder filled by `_sample_placeholder`.
PII_TEMPLATES = {
    "email": (
        "<{word}@{word}.{tld}>",
        "<{word}.##@{word}#.{word}.{tld}>",
        "mail: <{Word}.{Word}@{word}.{tld}>",
        "<{word}_{word}##@{word}-{word}.{tld}>",
        "<{word} [at] {word} [dot] {tld}>",
        "<{word}.{word}(at){word}.{tld}>",
    ),
    "ip": (
        "<{byte}.{byte}.{byte}.{byte}>",
        "<{byte}.{byte}.{byte}.{byte}>:####",
        "<{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}>",
    ),
    "card": (
        "<{card}>",
        "<{spaced_card}>",
        "card <{dashed_card}>",
        "{byte} <{card}>",
        "<{card}> ##/##",
    ),
    "phone": (
        "<+# (###) ###-####>",
        "<+## ### #######>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "Tel. <0### ######>",
        "<0# ## ## ## ##>",
    ),
    "national_id": ("<###-##-####>", "SSN <###-##-####>"),
    "account": (
        "<{AZ}## #### #### #### #### ##>",
        "IBAN <{AZ}####################>",
    ),
    "secret": (
        "password=<{password}>",
        "password=<{hex}{hex}{hex}{hex}##>",
        "Password: <{password}>",
        'token = "<{long_hex}>"',
        "api_key=<{long_hex}>",
        "<AKIA{key}>",
        "<ghp_{password}{password}{password}>",
    ),
    "name": (
        "{title} <{Word} {Word}>",
        "{title} <{Word}>",
        "Dear <{Word} {Word}>,",
        "my name is <{Word} {Word}>",
    ),
    "address": (
        "<{byte} {Word} {street}>",
        "<#### {Word} {Word} {street}>",
        "<{byte} rue {Word}>",
        "<Calle {Word} {byte}>",
    ),
}
NEGATIVE_TEMPLATES = (
    "{byte}",
    "####",
    "#.",
    "#.#",
    "{AZ} #.#.",
    "{AZ}-{AZ} #.#",
    "version #.",
    "Version #.#.",
    "v#.##.#",
    "#.#.####.###",
    "9##.{byte}.{byte}.7##",
    "20##-##-##",
    "##.##.19##",
    "##:##:##",
    "$##.##",
    "#,###,###",
    "##%",
    "pages ###-###",
    "(19##)",
    "order ########",
    "##########",
    "ISBN 978-#-###-#####-#",
    "{not_a_card}",
    "commit {long_hex}",
    "{byte} {Word}",
    "{Word} {byte}",
    "20## {Word} {Word}",
    "@{word}",
    "{word}##",
    "{AZ}##",
    "{byte} {byte} {byte} {byte} {byte}",
    "Dear Customer,",
    "the password is too short",
)


def planted_lines(
    context_texts: Sequence[str], n_lines: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield lines and their PII spans, each with two synthetic values among context words."""
    rng = Random(seed)
    word_lists = [words for text in context_texts if (words := text.split())]

    def sample_context() -> str:
        words = (
            rng.choice(word_lists)
            if word_lists
            else [_sample_placeholder(rng, "word") for _ in range(6)]
        )
        offset = rng.randrange(len(words))
        return "".join(
            f"{word} " for word in words[offset : offset + rng.choice((0, 0, 1, 3, 5))]
        )

    for _ in range(n_lines):
        line, spans = sample_context(), []
        for _ in range(2):
            if rng.random() < 0.4:
                line += _fill_template(rng, rng.choice(NEGATIVE_TEMPLATES))
            else:
                kind = rng.choice(list(PII_TEMPLATES))
                prefix, _, rest = _fill_template(
                    rng, rng.choice(PII_TEMPLATES[kind])
                ).partition("<")
                entity, _, suffix = rest.partition(">")
                start = len(line + prefix)
                spans.append(Span(kind, start, start + len(entity)))
                line += prefix + entity + suffix
            line += rng.choice((" ", " ", " ", ". ", ", ", "! ")) + sample_context()
        yield line.rstrip(), spans


def _fill_template(rng: Random, template: str) -> str:
    parts = string.Formatter().parse(template)
    text = "".join(
        literal + (_sample_placeholder(rng, name) if name else "")
        for literal, name, _, _ in parts
    )
    return "".join(rng.choice(string.digits) if char == "#" else char for char in text)


def _sample_placeholder(rng: Random, name: str) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def random_card_number(separator: str, valid: bool = True) -> str:
        payload = random_string(string.digits, 15, 15)
        digits = next(
            payload + check_digit
            for check_digit in string.digits
            if passes_luhn(payload + check_digit) == valid
        )
        return separator.join(digits[start : start + 4] for start in range(0, 16, 4))

    hex_digits = string.hexdigits[:16]
    return {
        "word": lambda: random_string(string.ascii_lowercase, 2, 10),
        "Word": lambda: random_string(string.ascii_lowercase, 3, 9).title(),
        "AZ": lambda: random_string(string.ascii_uppercase, 2, 2),
        "byte": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "hex": lambda: random_string(hex_digits, 4, 4),
        "long_hex": lambda: random_string(hex_digits, 32, 40),
        "key": lambda: random_string(
            string.ascii_uppercase + string.digits[rng.randint(0, 10) :], 16, 16
        ),
        "password": lambda: random_string(string.ascii_letters + string.digits, 8, 14),
        "card": lambda: random_card_number(""),
        "spaced_card": lambda: random_card_number(" "),
        "dashed_card": lambda: random_card_number("-"),
        "not_a_card": lambda: random_card_number("", valid=False),
        "tld": lambda: rng.choice(("com", "org", "net", "de", "fr", "es")),
        "title": lambda: rng.choice(
            ("Mr.", "Mrs.", "Ms.", "Dr.", "Herr", "Frau", "Mme", "Sra.")
        ),
        "street": lambda: rng.choice(("Street", "Avenue", "Road", "Lane")),
    }[name]()

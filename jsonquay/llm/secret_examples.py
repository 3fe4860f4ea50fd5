"""Generate synthetic training data for the secret tagger, since real credentials cannot be stored.

Random strings in common credential formats and contexts are inserted into corpus passages, as are
hard negatives that resemble secrets. None of the values is a working credential.
"""

from collections.abc import Iterator, Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

_ALPHANUMERIC = ascii_letters + digits
_HEX = "0123456789abcdef"

# Publicly documented access token prefixes.
_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "npm_",
    "hf_",
    "AIza",
)

# Config key names and assignment syntaxes.
_SECRET_KEY_NAMES = (
    "password passwd pwd passphrase secret client_secret token auth_token access_key api_key"
    " apikey private_key credentials signing_key"
).split()
_NON_SECRET_KEY_NAMES = (
    "name user host path id version title date region model file url".split()
)
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "{name} => '{value}'",
    "export {NAME}={value}",
    "--{name} {value}",
    "the {name} is {value}",
    "<{name}>{value}</{name}>",
    "{value}",
)
_CREDENTIAL_TEMPLATES = (
    "Authorization: Bearer {value}",
    "postgres://{word}:{value}@{word}.example.org/",
)
_NON_SECRET_TEMPLATES = (
    "the {name} is {word}",
    "reset your {name} {word}",
    "{name}: ${{{NAME}}}",
    "{name} = None",
)

_FILLER_WORDS = (
    "the a of and to in is was for with account service request server update settings example"
    " missing expired required internationalisation configuration"
).split()


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield ``count`` texts, each with the span of its inserted secret, if any."""
    rng = Random(seed)
    for index in range(count):
        words = passages[index % len(passages)].split(" ") if passages else []
        if len(words) < 3 or index % 5 == 0:
            words = rng.choices(_FILLER_WORDS, k=rng.randrange(12))
        is_secret = rng.random() < 0.4
        if is_secret:
            template = rng.choice(_ASSIGNMENT_TEMPLATES + _CREDENTIAL_TEMPLATES)
            value = _random_token(rng)
            if template != "{value}" and rng.random() < 0.3:
                value = _random_password(rng)
        elif rng.random() < 0.2:
            template = rng.choice(_NON_SECRET_TEMPLATES)
            value = ""
        else:
            template = rng.choice([rng.choice(_ASSIGNMENT_TEMPLATES), "{value}"])
            value = _random_hard_negative(rng)
        name = rng.choice(
            _SECRET_KEY_NAMES if is_secret or not value else _NON_SECRET_KEY_NAMES
        )
        fields = {"name": name, "NAME": name.upper(), "word": rng.choice(_FILLER_WORDS)}
        prefix, _, suffix = template.partition("{value}")
        insert_at = rng.randint(0, len(words))
        head = " ".join([*words[:insert_at], prefix.format(**fields)])
        text = head + value + " ".join([suffix.format(**fields), *words[insert_at:]])
        yield text, [(len(head), len(head) + len(value))] if is_secret else []


def _random_string(
    rng: Random, alphabet: str, min_length: int, max_length: int = 0
) -> str:
    return "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length or min_length))
    )


def _random_token(rng: Random) -> str:
    generators = (
        lambda: rng.choice(_PREFIXES) + _random_string(rng, _ALPHANUMERIC, 20, 48),
        lambda: _random_string(rng, _ALPHANUMERIC, 20, 64),
        lambda: _random_string(rng, _ALPHANUMERIC + "+/", 38, 44)
        + "=" * rng.randrange(3),
        lambda: "eyJ"
        + ".".join(_random_string(rng, _ALPHANUMERIC + "-_", 20, 44) for _ in range(3)),
        lambda: "AKIA" + _random_string(rng, ascii_uppercase + digits, 16),
        lambda: _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 32, 64),
    )
    return rng.choice(generators)()


def _random_password(rng: Random) -> str:
    if rng.random() < 0.5:
        return _random_string(rng, _ALPHANUMERIC, 10, 18)
    word = _random_string(rng, ascii_lowercase, 5, 9).capitalize()
    return (
        word + rng.choice(["", "!", "#", "_", "-"]) + _random_string(rng, digits, 2, 4)
    )


def _random_hard_negative(rng: Random) -> str:
    def random_digits(*lengths: int) -> list[str]:
        return [_random_string(rng, digits, length) for length in lengths]

    a, b, c = rng.choices(_FILLER_WORDS, k=3)
    generators = (
        lambda: "-".join(
            _random_string(rng, _HEX, length) for length in (8, 4, 4, 4, 12)
        ),
        lambda: _random_string(rng, _HEX, 6, 12),
        lambda: _random_string(rng, digits, 1, 24),
        lambda: ".".join(str(rng.randrange(256)) for _ in range(rng.randint(2, 4))),
        lambda: "{}-{}-{}T{}:{}:{}Z".format(*random_digits(4, 2, 2, 2, 2, 2)),
        lambda: "+{} ({}) {}-{}".format(*random_digits(1, 3, 3, 4)),
        lambda: "{}.{}@{}{}.example.org".format(
            a, *random_digits(2), b, *random_digits(1)
        ),
        lambda: f"https://{a}.example.org/{b}/{rng.randrange(9999)}?{c}=1",
        lambda: f"/{a}/{b}_{c}{rng.randrange(99)}.txt",
        lambda: a + b.capitalize() + c.capitalize() + rng.choice(["", "", "2", "64"]),
        lambda: rng.choice(["", "_"]).join([a, b, c]).upper(),
        lambda: a + b + c,
    )
    return rng.choice(generators)()

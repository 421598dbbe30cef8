"""Labelled findings that teach the secret scan what secrets look like.

Every text is made up by rule from random characters; no credential in it was
ever valid.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable
from datetime import datetime, timedelta

UPPER_DIGITS = string.ascii_uppercase + string.digits
LETTERS_DIGITS = string.ascii_letters + string.digits
BASE64 = LETTERS_DIGITS + "+/"
HEX = "0123456789abcdef"

#: Parts that made-up words are put together from.
SYLLABLES = "an be ci de en fo gra hi in ka le mo nu or pre qua ri sto ti un ver wa xo yl za éa ü ñe".split()
ENDINGS = ("com", "org", "net", "example", "nl", "io")


def _chars(r: random.Random, alphabet: str, low: int, high: int | None = None) -> str:
    return "".join(r.choices(alphabet, k=r.randint(low, high or low)))


def _word(r: random.Random) -> str:
    return "".join(r.choices(SYLLABLES, k=r.randint(1, 5)))


def _plain_word(r: random.Random) -> str:
    return _word(r).encode("ascii", "ignore").decode() or "word"


def _prose(r: random.Random, low: int, high: int) -> str:
    return " ".join(_word(r) + r.choice(["", "", "", "", ",", "."]) for _ in range(r.randint(low, high)))


def _moment(r: random.Random) -> datetime:
    return datetime(2015, 1, 1) + timedelta(seconds=r.randrange(400_000_000))


def _uuid(r: random.Random) -> str:
    return "-".join(_chars(r, HEX, n) for n in (8, 4, 4, 4, 12))


def _password(r: random.Random) -> str:
    return _plain_word(r).capitalize() + _chars(r, string.digits, 1, 4) + _chars(r, LETTERS_DIGITS + "!$%*#", 3, 10)


#: Shapes of secret strings.
SECRETS: tuple[Callable[[random.Random], str], ...] = (
    lambda r: _chars(r, LETTERS_DIGITS, 24, 64),
    lambda r: _chars(r, BASE64, 40, 88) + r.choice(["", "=", "=="]),
    lambda r: r.choice(["ghp_", "gho_", "glpat-", "npm_", "hf_"]) + _chars(r, LETTERS_DIGITS, 20, 40),
    lambda r: r.choice(["sk_live_", "rk_live_", "sk-", "pk_live_"]) + _chars(r, LETTERS_DIGITS, 24, 48),
    lambda r: f"xoxb-{_chars(r, string.digits, 11)}-{_chars(r, string.digits, 12)}-{_chars(r, LETTERS_DIGITS, 24)}",
    lambda r: "eyJ" + ".".join(_chars(r, LETTERS_DIGITS + "_-", n, 2 * n) for n in (20, 50, 43)),
    lambda r: "AIza" + _chars(r, LETTERS_DIGITS + "_-", 35),
    lambda r: f"SG.{_chars(r, LETTERS_DIGITS + '_-', 22)}.{_chars(r, LETTERS_DIGITS + '_-', 43)}",
)
#: Names that say that a secret follows.
NAMES = (
    "pwd passphrase credential credentials private_key privateKey auth_key authorization client_secret DB_PWD bearer "
    "access_token API_KEY secretKey AUTH_TOKEN password"
).split()

#: Strings of letters and digits that are no secrets.
HARMLESS: tuple[Callable[[random.Random], str], ...] = (
    lambda r: f"{_plain_word(r)}.{_chars(r, string.digits, 1, 4)}@mail{r.randint(1, 9)}.{_plain_word(r)}.{r.choice(ENDINGS)}",
    lambda r: f"https://www.{_plain_word(r)}{r.randint(1, 99)}.{r.choice(ENDINGS)}/{_moment(r):%Y/%m}/{_plain_word(r)}-{_plain_word(r)}-{r.randint(1, 9999)}",
    lambda r: f"{_moment(r):%Y-%m-%dT%H:%M:%SZ}",
    lambda r: f"IMG_{_moment(r):%Y%m%d_%H%M%S}.{r.choice(['jpg', 'png', 'mp4'])}",
    lambda r: f"{r.choice(['request', 'session id', 'uuid', 'id', 'trace'])}: {_uuid(r)}",
    lambda r: f"{r.choice(['commit', 'sha1', 'revision', 'checksum', 'md5', 'sha256'])} {_chars(r, HEX, r.choice([20, 32, 40, 64]))}",
    lambda r: f"{_plain_word(r)}-{_plain_word(r)}-{r.randint(0, 9)}.{r.randint(0, 30)}.{r.randint(0, 9)}-beta.{r.randint(1, 9)}",
    lambda r: "_".join([_plain_word(r), _plain_word(r), _plain_word(r), str(r.randint(1, 99))]),
    lambda r: "-".join([_plain_word(r), _plain_word(r), str(r.randint(1900, 2030)), _plain_word(r)]),
    lambda r: f"/{_plain_word(r)}/{_plain_word(r)}{r.randint(1, 9)}/{_plain_word(r)}/{_plain_word(r)}.py",
    lambda r: f"NL{r.randint(10, 99)}ABCD{_chars(r, string.digits, 10)}",
    lambda r: f"{_chars(r, string.ascii_uppercase, 2, 4)}-{_chars(r, string.digits, 4, 8)}-{_chars(r, UPPER_DIGITS, 4, 8)}",
    lambda r: _plain_word(r) + _chars(r, string.digits, 12, 20),
    lambda r: _plain_word(r) * r.randint(4, 9) + str(r.randint(0, 9)),
    lambda r: f"{r.choice(['bearer', 'credentials', 'authorization', 'pwd'])}: {r.choice(['see', 'page', 'form'])}{r.randint(10, 999)}-{_plain_word(r)}",
    lambda r: f"data:image/png;base64,iVBORw0KGgo{_chars(r, BASE64, 40, 200)}",
)


def _secret(r: random.Random) -> tuple[str, str]:
    """A secret and a line that holds it."""
    if (way := r.random()) < 0.15:
        secret = _password(r)
        scheme = r.choice(["postgres", "mysql", "mongodb", "https", "amqp", "redis"])
        return secret, f"{scheme}://{_plain_word(r)}:{secret}@{_plain_word(r)}.{r.choice(ENDINGS)}/{_plain_word(r)}"
    secret = _password(r) if way < 0.3 else r.choice(SECRETS)(r)
    if way < 0.7:
        quote = r.choice(["", '"', "'"])
        return secret, f"{r.choice(NAMES)}{r.choice([' = ', '=', ': ', ':'])}{quote}{secret}{quote}"
    return secret, r.choice(["{}", "({})", "key {}", "-H 'X-Key: {}'", "<{}>", "use {} now"]).format(secret)


def labelled_findings(count: int = 6000, seed: int = 5) -> list[tuple[str, str | None]]:
    """Texts, each with the secret that it holds, or None; half of each kind."""
    r = random.Random(seed)
    found = []
    for i in range(count):
        secret, line = _secret(r) if i % 2 else (None, r.choice(HARMLESS)(r))
        joint = r.choice([" ", "\n", " ", "### ", "&&& "])
        found.append((_prose(r, 0, 8) + joint + line + joint + _prose(r, 0, 6), secret))
    return found

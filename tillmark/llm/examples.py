"""Synthetic training data to bootstrap the secret and PII models until reviewed findings are available.

All values are randomly generated from public formats. They are embedded in text sampled from the corpus,
along with similar-looking hard negatives, so that a model has to learn from both format and context.
"""

import random
import re
import string
from collections.abc import Mapping, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, regexp_extract_all

from tillmark.llm.expressions import nested_literal
from tillmark.llm.training import bounded_sample

# Schema of a text and its labelled spans. Offsets are in code points, and end offsets are exclusive.
LABELLED_SCHEMA = (
    "text: string, spans: array<struct<kind: string, start: int, end: int>>"
)

# Templates by kind. « and » delimit the labelled span. {digit 4} expands to four random digits, {hex 8-12} to
# between eight and twelve hex digits, and {this|that} to one of the alternatives.
_PASSWORD_NAME = "{password|passwd|pwd|db_pass|PASSWORD|passphrase|adminPassword}"
_KEY_NAME = "{api_key|API_KEY|apiKey|secret|client_secret|SECRET_KEY|token|auth_token|access_key|private_key|auth}"
_PLACEHOLDER = "{YOUR_API_KEY_HERE|<your-token>|xxxxxxxxxxxxxxxx|os.environ.get|undefined|required}"
_ASSIGNMENT_OPERATOR = '{=|=| = |: |: |="| = "|": "|=\'| => \'}'
_VALUE_TERMINATOR = '{||"|",|\'|;}'
SECRET_TEMPLATES = {
    "secret": (
        _KEY_NAME + _ASSIGNMENT_OPERATOR + "«{alnum 16-48}»" + _VALUE_TERMINATOR,
        _KEY_NAME + _ASSIGNMENT_OPERATOR + "«{hex 24-64}»" + _VALUE_TERMINATOR,
        _KEY_NAME
        + _ASSIGNMENT_OPERATOR
        + "«{base64 24-88}{|=|==}»"
        + _VALUE_TERMINATOR,
        _KEY_NAME
        + _ASSIGNMENT_OPERATOR
        + "«{hex 8}-{hex 4}-{hex 4}-{hex 4}-{hex 12}»"
        + _VALUE_TERMINATOR,
        _PASSWORD_NAME
        + _ASSIGNMENT_OPERATOR
        + "«{alnum 4-9}{!|#|%|*|}{alnum 3-9}»"
        + _VALUE_TERMINATOR,
        _PASSWORD_NAME
        + _ASSIGNMENT_OPERATOR
        + "«{upper 1}{lower 4-9}{digit 2-4}{!|}»"
        + _VALUE_TERMINATOR,
        "{Authorization: |}{Bearer|Basic} «{alnum 20-60}{|=}»",
        "{postgres|mysql|redis|https}://{lower 3-8}:«{alnum 8-20}»@{lower 4-9}.example.com/{lower 3-6}",
        "«{ghp_|gho_|glpat-|sk_live_|sk-|AIza|npm_|hf_}{alnum 24-40}»",
        "«{xoxb|xoxp}-{digit 10-12}-{digit 10-12}-{alnum 24}»",
        "«{AKIA|ASIA}{base32 16}»",
        "«eyJ{alnum 17-33}.eyJ{alnum 30-90}.{alnum 43}»",
        "PRIVATE KEY-----\n«MII{base64 61}»\n",
    ),
    "harmless": (
        _KEY_NAME + _ASSIGNMENT_OPERATOR + _PLACEHOLDER + _VALUE_TERMINATOR,
        _PASSWORD_NAME
        + _ASSIGNMENT_OPERATOR
        + "{********|<password>|$DB_PASSWORD|getpass()|config.password|example}"
        + _VALUE_TERMINATOR,
        "{sort_key|primary_key|keyword|author|passage|tokenizer|keys}"
        + _ASSIGNMENT_OPERATOR
        + "{word}{_|}{word}{|s|_id}"
        + _VALUE_TERMINATOR,
        "{commit |sha256: |md5=|checksum |revision |ETag: |digest }{hex 32-64}",
        "{request id |uuid: |id=|trace |/items/}{hex 8}-{hex 4}-{hex 4}-{hex 4}-{hex 12}",
        "{order |tracking number |serial |ISBN |ref }{upper 0-3}{digit 14-22}",
        "{/usr/lib/|src/|https://example.org/}{word}/{word}{digit 0-2}/{word}{_|-}{word}{.py|.html|.tar.gz|}",
        "{get|set|parse|Abstract}{upper 1}{lower 3-8}{upper 1}{word}{Factory|Handler|V2|Async}",
        "{word}-{word}-{digit 1}.{digit 1-2}.{digit 1-2}{-rc1|.whl|-x86_64|}",
        "20{digit 2}-0{digit 1}-1{digit 1}{T|_|-}{digit 6}{Z|.log|}",
        "data:image/png;base64,iVBORw0KGgo{base64 20-200}",
        "{word}{word}.{digit 1-3}@{word}{digit 0-1}.example.com",
        "{word}@{word}{digit 1}.{word}.example.org",
    ),
}

_PHONE_PREFIX = (
    "{call |phone: |Tel. |mobile |fax |Telefon |téléphone |teléfono |contact }"
)
_REFERENCE_PREFIX = "{order |invoice no. |ref |serial |tracking |SKU |id=|#|item }"
PII_TEMPLATES = {
    "email": (
        "{|mail |write to |e-mail: }«{word}{.|_|}{word}{digit 0-2}@{word}.{example.com|example.org|example}»",
        "{|mail |contact }«{word}{.|}{word}{ [at] |(at)|[at]| @ }{word}{.| [dot] |(dot)}example»",
    ),
    "ip": (
        "{|from |IP |client |address }«{octet}.{octet}.{octet}.{octet}»",
        "{|from |IP |host }«2001:db8:{hex 1-4}:{hex 1-4}:{hex 1-4}:{hex 1-4}:{hex 1-4}:{hex 1-4}»",
        "{|from |IP }«{2001:db8|fe80}::{hex 2-4}:{hex 2-4}»",
    ),
    "card": (
        "{||card |Visa |paid with |Karte }«{card}»",
        "{||card |credit card: }«{card}»",
    ),
    "phone": (
        "«+{digit 1-2} {digit 3}{ |-}{digit 3}{ |-}{digit 4}»",
        "«{+1 |}({digit 3}) {digit 3}-{digit 4}»",
        "«{digit 3}-{digit 3}-{digit 4}»",
        _PHONE_PREFIX + "«{0|+4|+3}{digit 2-4}{ |/|-|}{digit 6-8}»",
        _PHONE_PREFIX + "«0{digit 1} {digit 2} {digit 2} {digit 2} {digit 2}»",
        _PHONE_PREFIX + "«{digit 3}{ |.}{digit 3}{ |.}{digit 3-4}»",
    ),
    "ssn": (
        "{|SSN |social security number }«{digit 3}-{digit 2}-{digit 4}»",
        "{SSN |SSN: |social security number }«{digit 9}»",
    ),
    "iban": (
        "{|IBAN |account |Konto }«{DE|AT|ES}{digit 20}»",
        "{|IBAN: |bank }«{DE|FR|GB}{digit 2} {digit 4} {digit 4} {digit 4} {digit 4} {digit 2}»",
    ),
    "harmless": (
        "{version |v|release |build |section |firmware }{digit 1-2}.{digit 1}.{digit 1-2}.{digit 1-2}",
        "{3|5|7|9}{digit 2-3}.{digit 1-3}.{digit 1-4}.{digit 1-3}",
        "{octet}.{octet}.{4|6|8}{digit 2}.{digit 1-3}",
        "{|at |time }{digit 2}:{digit 2}:{digit 2}",
        "{||number }{miscard}",
        _REFERENCE_PREFIX + "{miscard}",
        _REFERENCE_PREFIX + "{digit 7-15}",
        _REFERENCE_PREFIX + "{digit 2-4}-{digit 3-7}-{digit 2-5}",
        _REFERENCE_PREFIX + "{upper 2}{digit 2}{upper 2-4}{digit 6-8}",
        "{digit 7-14}",
        "ISBN {978-|}{digit 1}-{digit 3}-{digit 5}-{digit 1}",
        "{19|20}{digit 2}{-|/}0{digit 1}{-|/}{digit 2}{| 12}",
        "{digit 2}.{digit 2}.{19|20}{digit 2}",
        "{19|20}{digit 2}{-| }{19|20}{digit 2}",
        "{|total |$|€ }{digit 1-3}{ |.}{digit 3}{ |.}{digit 3}{| EUR| km| people}",
        "{digit 1-5}.{digit 3-9}",
        "{word}@{2x.png|3x.png|2x.jpg|1.2.3|4.17.0}",
        "{digit 1-2} @ {digit 1-2}.{digit 2}",
        '{commit |token = "|}{hex 0-6}{lower 1}{digit 9-16}{lower 1}{hex 8-20}',
    ),
}

_ALPHABETS = {
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "hex": string.digits + "abcdef",
    "alnum": string.ascii_letters + string.digits,
    "base32": string.ascii_uppercase + "234567",
    "base64": string.ascii_letters + string.digits + "+/",
}
# Fraction of examples that get a second value, since real values are often adjacent (e.g. in tables).
_PAIRED_FRACTION = 0.4
_VOCABULARY_SAMPLE_DOCS = 200
_VOCABULARY_SAMPLE_WORDS = 100
_FILLER_WORDS = "the of and to in is that for it with as was on be by".split()


def _generate_card_number(rng: random.Random, valid: bool) -> str:
    """Generate a number in payment card format, with a valid or invalid Luhn check digit."""
    prefix, groups = rng.choice(
        [
            ("4", (4, 4, 4, 4)),
            ("5", (4, 4, 4, 4)),
            ("6", (4, 4, 4, 4)),
            ("37", (4, 6, 5)),
        ]
    )
    payload = (prefix * valid + "".join(rng.choices(string.digits, k=16)))[
        : sum(groups) - 1
    ]
    luhn_sum = sum(
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(reversed(payload))
    )
    digits = iter(f"{payload}{(-luhn_sum + (0 if valid else rng.randint(1, 9))) % 10}")
    return rng.choice(["", " ", "-"]).join(
        "".join(next(digits) for _ in range(size)) for size in groups
    )


def _fill_template(template: str, vocabulary: Sequence[str], rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, _, length_range = match[1].partition(" ")
        if "|" in match[1]:
            return rng.choice(match[1].split("|"))
        if name in ("card", "miscard"):
            return _generate_card_number(rng, valid=name == "card")
        if name in _ALPHABETS:
            min_len, _, max_len = length_range.partition("-")
            return "".join(
                rng.choices(
                    _ALPHABETS[name],
                    k=rng.randint(int(min_len), int(max_len or min_len)),
                )
            )
        return {"word": rng.choice(vocabulary), "octet": str(rng.randrange(256))}[name]

    return re.sub(r"\{(.*?)\}", expand_placeholder, template)


def generate_synthetic_examples(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]],
    count: int = 8000,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` :data:`LABELLED_SCHEMA` rows by surrounding filled templates with words sampled from ``docs``."""
    sample = bounded_sample(docs.select("text"), _VOCABULARY_SAMPLE_DOCS).dropna()
    first_words = sample.select(
        F.slice(
            regexp_extract_all("text", lit(r"\p{L}{1,20}[.,]?"), 0),
            1,
            _VOCABULARY_SAMPLE_WORDS,
        )
    )
    context_words = [
        word for (doc_words,) in first_words.collect() for word in doc_words
    ] or _FILLER_WORDS
    vocabulary = [word.strip(".,").lower() for word in context_words]
    rng, rows = random.Random(seed), []
    choices = [(kind, template) for kind in templates for template in templates[kind]]
    for choice in islice(cycle(choices), count):
        left, right = (
            " ".join(rng.choices(context_words, k=rng.choice([0, 2, 8, 8])))
            for _ in range(2)
        )
        text, spans = left, []
        for kind, template in [
            choice,
            *rng.choices(choices, k=rng.random() < _PAIRED_FRACTION),
        ]:
            annotated = (text and text + rng.choice("   \n")) + _fill_template(
                template, vocabulary, rng
            )
            if "«" in annotated:
                spans.append(
                    {
                        "kind": kind,
                        "start": annotated.index("«"),
                        "end": annotated.index("»") - 1,
                    }
                )
            text = re.sub("[«»]", "", annotated)
        rows.append(
            {
                "text": (
                    text + rng.choice([" ", " ", ". ", ", ", "\n"]) + right
                ).rstrip(),
                "spans": spans,
            }
        )
    return docs.sparkSession.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{LABELLED_SCHEMA}>>"))
    )

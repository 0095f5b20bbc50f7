"""Synthetic training data to bootstrap the PII tagger when no annotations exist yet.

Random values in common PII formats, along with hard negatives, are inserted into lines from the corpus
so that the tagger also learns the corpus's ordinary vocabulary. All inserted values are synthetic.
"""

import random
import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm.corpus import text_or_empty

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Each template placeholder expands to a random character from its alphabet; ~ expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "&": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}

# Value templates for each PII kind, and context words that may precede the value.
_PII_TEMPLATES = {
    "mailbox": (
        ["~ [at] ~ [dot] com", "~ (at) ~ (dot) org", "~.~ (at) ~.net", "~[at]~.com"],
        ["mail", "contact"],
    ),
    "telephone": (
        ["(###) ###-####", "###-###-####", "###.###.####", "0## #### ####"],
        ["call", "tel:", "phone"],
    ),
    "host": (
        ["%%%%:" * 7 + "%%%%", "2001:db8::%%%%:%%%", "%%:" * 5 + "%%"],
        ["address", "from"],
    ),
    "identity": (["###-##-####", "^^######^"], ["SSN", "id:"]),
    "account": (["^^## #### #### #### #### ##", "^^" + "#" * 20], ["IBAN", "account"]),
    "secret": (
        [
            "%" * 32,
            "%" * 40,
            "AKIA" + "&" * 16,
            "ghp_" + "*" * 36,
            "sk-" + "*" * 32,
            "*" * 40,
        ]
        + [
            name + "=" + placeholder * 18
            for name in ("password", "api_key")
            for placeholder in "%*"
        ],
        ["token =", "key:", "password", "secret ="],
    ),
}

# Hard negatives: values that only resemble PII, or that the strict patterns already handle.
_NON_PII_TEMPLATES = [
    *("#" * length for length in (1, 2, 3, 4, 4, 6, 10, 13, 16, 16, 19)),
    *(
        "####-##-##",
        "##/##/####",
        "##:##",
        "##:##:##",
        "####-####",
        "(####)",
        "(#)",
        "#### ####",
    ),
    *(
        "#.#",
        "#.##.#",
        "##.##",
        "#,###",
        "###.###.###.###",
        "^#",
        "^^^-#.#",
        "^" * 20,
        "=",
        "|",
    ),
    *(
        "~.~",
        "~-~",
        "~_~",
        "^~-^~-^~",
        "^^^^-^~-^~",
        "https://~.com/~/###",
        "~.##@~#.~.com",
        "~.~@~.org",
    ),
    *("at ~", "at at at at", "~.~ at ~", "~.##@~.~.com at ~", "dot", "net", "com"),
    *(" ".join("~" * num_words) for num_words in range(1, 7)),
]

_WORDS_PER_LINE = 16


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        return rng.choice(_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _generate_example(
    line: str, rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    words = (line.upper() if rng.random() < 0.1 else line).split()
    for _ in range(rng.randint(0, 2)):
        words.insert(
            rng.randint(0, len(words)),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
        )
    if rng.random() < 0.3:
        return " ".join(words), []
    kind = rng.choice(list(_PII_TEMPLATES))
    templates, context_words = _PII_TEMPLATES[kind]
    value = _fill_template(rng.choice(templates), rng)
    insert_index = rng.randint(0, len(words))
    context = [rng.choice(context_words)] if rng.random() < 0.3 else []
    prefix = " ".join([*words[:insert_index], *context, ""])
    return " ".join([prefix + value, *words[insert_index:]]), [
        (kind, len(prefix), len(prefix) + len(value))
    ]


def starter_labels(
    documents: DataFrame, examples: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate `examples` labelled passages from document prefixes that contain no digits or @ signs."""
    prefix = F.regexp_extract(
        text_or_empty(), rf"\A(?:\s{{0,9}}\S{{1,40}}(?!\S)){{0,{_WORDS_PER_LINE}}}", 0
    ).alias("line")
    clean_lines = (
        documents.select(prefix).filter(~F.col("line").rlike("[0-9@]")).distinct()
    )
    lines = [
        row.line
        for row in clean_lines.orderBy(F.xxhash64("line"), "line").take(examples)
    ] or [""]
    rng = random.Random(seed)
    rows = [_generate_example(lines[i % len(lines)], rng) for i in range(examples)]
    return documents.sparkSession.createDataFrame(rows, LABELLED_SCHEMA)

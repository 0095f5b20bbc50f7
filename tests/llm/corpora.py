"""Small test corpora with frequent duplicates and edge cases. All texts, ids and labels are synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.definitions import get_sql_definition

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row variant key count size draw group node digest rank label score kept copies target ids words n_tokens "
    "text_sha256 component_id value element position a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "one ",
    "nul\x00inside \x00 and a bell \x07",
    "it's  don't\n\nWe'LL ''s, a.b ,. x",
    "no break   wide   space　\n\u0085 next\x1c \x1f end \n ",
    "ΟΔΟΣ İstanbul é ́ straße 日本語のテキスト 😀👍🏽 ٣٤",
    "before <|endoftext|> after<|endoftext|>.<|startoftext|> <|ENDOFTEXT|>",
    "x" * 3000,
    "x" * 2999 + "y",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


class TextGenerator(random.Random):
    def word(self) -> str:
        if self.random() < 0.3:
            return self.choice(["the", "of", "and", "The"])
        return "".join(
            self.choices(
                ["ba", "ko", "ri", "mé", "su", "Ta", "lo", "ne"], k=self.randint(2, 4)
            )
        )

    def words(self, count: int) -> list[str]:
        return [self.word() for _ in range(count)]

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for i in self.sample(range(len(words)), num_edits):
            words[i] = self.word() + "!"
        return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows: edge cases, exact and near duplicates, shared passages, and null, duplicate and extreme ids."""
    generator = TextGenerator(3)
    original = generator.text(130)
    passage = generator.text(70)
    edit_chain = [generator.text(100)]
    for _ in range(8):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generator.text(generator.randint(1, 90)) for _ in range(30)),
        *[original] * 40,
        original.upper(),
        original.replace(" ", "\n "),
        *(
            generator.edited(original, num_edits)
            for num_edits in (1, 2, 3, 4, 5, 8)
            for _ in range(4)
        ),
        *edit_chain,
        *(
            f"{generator.text(generator.randint(0, 20))} {passage} {generator.text(generator.randint(5, 20))}"
            for _ in range(30)
        ),
        *(
            " ".join(passage.split()[start : start + length])
            for start in (0, 7)
            for length in (49, 50, 51)
        ),
        *("again " * count for count in (49, 50, 300)),
        f"{generator.text(30_000)} {passage}",
    ]
    ids = generator.sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    duplicate_id_rows = [
        (None, original),
        (None, generator.text(60)),
        (None, "one"),
        (ids[30], passage),
        (ids[31], None),
    ]
    return [
        *rows,
        *rows[26:36],
        *duplicate_id_rows,
        (2**63 - 1, edit_chain[0]),
        (2**63 - 1, edit_chain[0]),
        (-(2**63), "one"),
    ]


def make_documents_table(rows: Sequence[tuple]) -> pa.Table:
    """Build a table from (id, text[, source]) rows. Missing sources are assigned round-robin by id and may be null."""
    default_sources = ["hot", "b", "hot", None, "Z", "hot", "é"]
    records = [
        (
            doc_id,
            text,
            "en",
            (
                source[0]
                if source
                else default_sources[(doc_id or 0) % len(default_sources)]
            ),
            len(text or ""),
        )
        for doc_id, text, *source in rows
    ]
    return pa.table(
        [[row[i] for row in records] for i in range(len(DOCUMENTS_SCHEMA))],
        schema=DOCUMENTS_SCHEMA,
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(
    folder: Path,
    rows: Sequence[tuple],
    labels: Sequence[tuple[int | None, int | None]] = (),
) -> str:
    pq.write_table(make_documents_table(rows), folder / "documents.parquet")
    label_columns = [
        [doc_id for doc_id, _ in labels],
        [quality for _, quality in labels],
        [0] * len(labels),
    ]
    pq.write_table(
        pa.table(label_columns, schema=LABELS_SCHEMA), folder / "labels.parquet"
    )
    return str(folder)


def read_rows(
    folder: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet")
        .select(columns)
        .to_pylist()
    ]


def run_reference_query(name: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')"
        )
        return connection.sql(get_sql_definition(name)).to_arrow_table()


def reference_components(
    ids: Sequence[int | None], sets: Sequence[set], threshold_percent: int
) -> list[int | None]:
    """Return the minimum id in each set's connected component, linking sets that meet the Jaccard threshold."""
    components = [{i} for i in range(len(sets))]
    for i, elements in enumerate(sets):
        for j in range(i):
            overlap = len(elements & sets[j])
            if overlap and 100 * overlap >= threshold_percent * (
                len(elements) + len(sets[j]) - overlap
            ):
                merged = components[i] | components[j]
                components = [
                    merged if node in merged else component
                    for node, component in enumerate(components)
                ]
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]

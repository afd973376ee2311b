"""Synthetic documents for the corpus operator tests. No text here comes from an external source."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import data_folder
from tillhouse.llm.tokenizer import DEFAULT_TOKENIZER_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that collide with the operators' output or intermediate columns, or that need quoting.
CONFLICTING_COLUMNS = """
    key_id key_hash uses count size rank first place part shard slot group kept distance fingerprint
    spans lines removed_spans removed_lines n_words n_tokens value_0 x0 a.b
""".split()

_SYLLABLES = (
    "an be co da el fi go hu in jo ka lu me no or pa qui re st tu ve wy ñe ül".split()
)
_FUNCTION_WORDS = "the of and to a in is that".split()


def table(rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    )


def sample_rows(name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(
                f"{data_folder(scale)}/{name}.parquet", columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_other_columns_preserved(row: dict, *output_columns: str) -> None:
    assert all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in output_columns
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def row_multiset(rows: Iterable[dict], *columns: str) -> Counter:
    """Return a multiset of the given columns' values, for order-independent comparison."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def random_words(chance: random.Random, count: int) -> list[str]:
    return [
        "".join(chance.choices(_SYLLABLES, k=chance.randint(1, 4)))
        for _ in range(count)
    ]


def prose(chance: random.Random, words: int) -> str:
    """Generate random prose-like text with function words, capitalization, punctuation and paragraphs."""
    parts, starts_sentence = [], True
    for word in random_words(chance, words):
        word = chance.choice(_FUNCTION_WORDS) if chance.random() < 0.3 else word
        (separator,) = chance.choices([" ", ", ", ". ", ".\n"], [85, 6, 7, 2])
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).rstrip(" ,.\n") + "."


def junk(chance: random.Random, words: int) -> str:
    prose_words = prose(chance, words).split()
    variants = (
        " ".join(word + chance.choice("#*$%&") * 3 for word in prose_words),
        " ".join(f"{word.upper()}!!" for word in prose_words),
        " | ".join(random_words(chance, words)),
        " ".join(random_words(chance, 1) * words),
    )
    return chance.choice(variants)


def mutate_text(chance: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = chance.randrange(len(words) + 1)
        words[pos : pos + chance.randint(0, 1)] = random_words(
            chance, chance.randint(0, 1)
        )
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, duplicate rows and ids, unusual characters, and texts longer than a batch slice."""
    chance = random.Random(7)
    duplicate_text = prose(chance, 90)
    shared_text = prose(chance, 70)
    return [
        (-5, None),
        (1001, ""),
        (1002, " \t\r\n\x0b\x0c\n"),
        (1003, "One"),
        (1004, duplicate_text),
        (1004, duplicate_text),
        (1005, prose(chance, 60)),
        (1005, prose(chance, 60)),
        (None, shared_text),
        (None, None),
        (1006, shared_text),
        (
            1007,
            "ÄÖÜ straße\u00a0 \u3000\n\u2003 x\x00y 漢字😀😀 it's  \n\n  <|endoftext|> \x1f \x85 end  ",
        ),
        (1008, "z" * 5000),
        (1009, "tick tock " * 700),
        (1 << 40, prose(chance, 220_000)),
    ]


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def whitespace_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def token_ids(text: str | None) -> list[int]:
    """Tokenize the whole text in a single call and return its token ids."""
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )

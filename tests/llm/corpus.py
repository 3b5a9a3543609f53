"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Three synthetic languages, each with its stop words and the syllables used to build other words.
_LANGUAGES = {
    "north": ("ek og ta fyr", "skj vik orn hal ulf stad gro"),
    "south": ("la de y con", "ña ma ri llo que bú so te"),
    "east": ("и на не", "ко ва ски про ли жен да"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 345 ?!",
    "Ünï cödé 😀 é İ ſK 漢字 かな \x00\x1c\x85 end ",
    "<|endoftext|> it's <|startoftext|>we'll~ ~",
    "same same same same same same",
    "same same same same same same",
]

# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """
    id ids node digest count place score kept keep_id lang_pred n_words n_tokens secrets words
    word personal_data component bucket size example_id loss_mask decoded start end
""".split()


def generate_text(num_words: int, seed: int, lang: str = "north") -> str:
    """Generate random sentences in a synthetic language."""
    rng = random.Random(seed)
    stop_words, syllables = map(str.split, _LANGUAGES[lang])
    words = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[n : n + 12]).capitalize() + "." for n in range(0, num_words, 12)
    )


def table(
    texts: Iterable[str | None], langs: Iterable[str | None] | None = None
) -> pa.Table:
    """Build an Arrow table of documents with sequential IDs starting at 0."""
    texts = list(texts)
    rows = zip(texts, ["north"] * len(texts) if langs is None else langs)
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": len(text) if text else None,
        }
        for doc_id, (text, lang) in enumerate(rows)
    ]
    return pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)


def documents(spark: SparkSession, *columns: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame from ``table(*columns)``, with extra columns to expose name collisions."""
    arrow_table = table(*columns)
    for name in CLASHING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(2)


def write_documents(data_dir: Path, arrow_table: pa.Table) -> str:
    pq.write_table(arrow_table, data_dir / "documents.parquet")
    return str(data_dir)


def read_sample_texts(data_dir: str) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``doc_id`` with nulls last."""
    rows = sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
    return list(map(itemgetter(*columns), rows))

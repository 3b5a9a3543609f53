"""Tests for the CLI, using the shared test SparkSession."""

import pytest

from tallyhouse.llm import cli, queries
from tests.llm.corpus import write_documents, table


def test_commands_can_be_chained(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    source_path = (
        write_documents(tmp_path, table(["one two", "three", "one two"]))
        + "/documents.parquet"
    )
    deduped_path = f"{tmp_path}/distinct"
    packed_path = f"{tmp_path}/packed"
    cli.main(["drop-copies", source_path, deduped_path])
    with pytest.raises(SystemExit):
        cli.main(["pack", deduped_path, packed_path])
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER)
    cli.main(["pack", deduped_path, packed_path, "--tokenizer", tokenizer_path])
    (sequence,) = spark.read.parquet(packed_path).collect()
    assert [(segment.example_id, segment.length) for segment in sequence.segments] == [
        (2, 3),
        (1, 2),
    ]

"""Apply one corpus operator to Parquet documents, or convert a folder of ARC files."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallyhouse.llm import bpe, language, packing, quality, warc
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.near_dedup import drop_near_duplicates
from tallyhouse.llm.personal_data import mask_personal_data
from tallyhouse.llm.queries import END_ID
from tallyhouse.llm.secret_scan import mask_secrets
from tallyhouse.llm.token_counts import WordPieceAutomaton, with_token_counts
from tallyhouse.session import build_session, create_local_session

_CONVERT = "convert-arc"

_CLEANING: dict[str, Callable[[DataFrame], DataFrame]] = {
    "label-languages": lambda docs: language.with_language(
        docs, language.fit_language_model(docs)
    ),
    "keep-quality": lambda docs: quality.keep_quality(docs, quality.fit_profiles(docs)),
    "drop-copies": drop_exact_duplicates,
    "drop-near-copies": drop_near_duplicates,
    "mask-secrets": mask_secrets,
    "mask-personal-data": mask_personal_data,
}

# These commands also take the path to a vocabulary file.
_TOKENIZING: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "encode": lambda docs, path: bpe.fit_codec(docs, path).encode(docs),
    "count": lambda docs, path: with_token_counts(
        docs, WordPieceAutomaton.from_sentencepiece(path)
    ),
    "pack": lambda docs, path: packing.pack_documents(docs, path, END_ID),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("command", choices=[*_CLEANING, *_TOKENIZING, _CONVERT])
    parser.add_argument(
        "input", help="Parquet with doc_id, text and lang, or ARC files"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--tokenizer", help=f"vocabulary file for {', '.join(_TOKENIZING)}"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    if args.command in _TOKENIZING and not args.tokenizer:
        parser.error(f"{args.command} needs --tokenizer")

    spark = create_local_session(args.local) if args.local else build_session()
    if args.command == _CONVERT:
        warc.convert_arc(spark, args.input, args.output).show(truncate=False)
        return
    docs = spark.read.parquet(args.input)
    if args.command in _TOKENIZING:
        result = _TOKENIZING[args.command](docs, args.tokenizer)
    else:
        result = _CLEANING[args.command](docs)
    result.write.parquet(args.output)

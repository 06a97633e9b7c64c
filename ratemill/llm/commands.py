"""Run one corpus operator on a Parquet table and write the result to a new path. Existing output is never overwritten."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ratemill.llm import (
    line_dedup,
    multi_index,
    packing,
    secret_scan,
    substring_dedup,
    toxicity,
)
from ratemill.llm.byte_bpe import encode_documents
from ratemill.llm.jaccard_join import JaccardJoin
from ratemill.llm.quality_rules import score_quality, build_language_profiles
from ratemill.llm.token_counts import count_tokens, load_piece_log_probabilities
from ratemill.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    WORD_BPE_FILE,
    read_vocabulary,
)
from ratemill.session import build_session
from ratemill.sources.files import StoragePath

# Takes the input DataFrame and parsed arguments. Returns the DataFrame to write, or None if it saves a model or index.
Command = Callable[[DataFrame, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if StoragePath(spark, args.output).exists():
        raise FileExistsError(args.output)
    result_df = args.command(spark.read.parquet(args.input), args)
    if result_df is not None:
        result_df.write.parquet(args.output)


def _drop_lines(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop long lines that are repeated across many documents."""
    return line_dedup.drop_common_lines(docs, args.min_chars, args.min_documents)


def _drop_duplicate_passages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop passages that already appear in an earlier document."""
    return substring_dedup.remove_repeats(docs, args.min_words)


def _drop_near_duplicates(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return JaccardJoin(args.width, args.threshold).keep_one_per_group(docs)


def _redact(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace each detected secret with a redaction marker."""
    return secret_scan.redact_secrets(
        docs, secret_scan.identifier_words(docs), args.min_novelty
    )


def _fit_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Train a toxicity model on labelled documents and save it."""
    spark = docs.sparkSession
    model = toxicity.fit_toxicity(
        docs, spark.read.parquet(args.labels), args.max_examples, args.window_words
    )
    toxicity.save_model(spark, model, args.output)


def _drop_toxic(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop documents that a saved model classifies as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.load_model(docs.sparkSession, args.model), args.threshold
    )


def _score_quality(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add the quality rule metrics and the pass/fail column `kept`."""
    return score_quality(docs, build_language_profiles(docs))


def _count_tokens(docs: DataFrame, args: Namespace) -> DataFrame:
    """Add each document's unigram token count."""
    return count_tokens(
        docs, load_piece_log_probabilities(read_vocabulary(args.vocabulary))
    )


def _encode(docs: DataFrame, args: Namespace) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return encode_documents(docs, read_vocabulary(args.vocabulary))


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(
        docs, read_vocabulary(args.vocabulary), args.capacity, args.end_id
    )


def _index(vectors: DataFrame, args: Namespace) -> None:
    """Build a vector index and save it."""
    multi_index.save_index(
        multi_index.build_index(vectors, args.sample_vectors), args.output
    )


def _search(queries: DataFrame, args: Namespace) -> DataFrame:
    """Find the nearest neighbours of each query vector in a saved index."""
    index = multi_index.load_index(queries.sparkSession, args.index)
    return index.search(
        queries, args.nearest, index.depth_for(args.nearest, args.recall)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m ratemill.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *path_args: str, **defaults: float | str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_arg in ("input", *path_args, "output"):
            subparser.add_argument(path_arg)
        for option, value in defaults.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                type=type(value),
                default=value,
                help=f"default: {value}",
            )

    add_command(
        "drop-lines",
        _drop_lines,
        min_chars=line_dedup.MIN_CHARS,
        min_documents=line_dedup.MIN_DOCUMENTS,
    )
    add_command(
        "drop-passages", _drop_duplicate_passages, min_words=substring_dedup.MIN_WORDS
    )
    add_command(
        "drop-copies",
        _drop_near_duplicates,
        width=JaccardJoin.width,
        threshold=JaccardJoin.threshold,
    )
    add_command("redact", _redact, min_novelty=secret_scan.MIN_NOVELTY)
    training_defaults = {
        "max_examples": toxicity.MAX_EXAMPLES,
        "window_words": toxicity.WINDOW_WORDS,
    }
    add_command("fit-toxicity", _fit_toxicity, "labels", **training_defaults)
    add_command(
        "drop-toxic", _drop_toxic, "model", threshold=toxicity.DEFAULT_SCORE_THRESHOLD
    )
    add_command("judge-quality", _score_quality)
    add_command("count-tokens", _count_tokens, vocabulary=SENTENCEPIECE_FILE)
    add_command("encode", _encode, vocabulary=BYTE_BPE_FILE)
    add_command(
        "pack",
        _pack,
        vocabulary=WORD_BPE_FILE,
        capacity=packing.MAX_SEQUENCE_LENGTH,
        end_id=packing.EOS_TOKEN_ID,
    )
    add_command("index", _index, sample_vectors=multi_index.SAMPLE_VECTORS)
    add_command("search", _search, "index", nearest=5, recall=multi_index.TARGET_RECALL)
    return parser

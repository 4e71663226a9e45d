"""Command-line interface: ``python -m lintel.llm COMMAND``. Each job writes a new output directory.

Tables are given as catalog names or Parquet paths. Document tables have doc_id and text columns.
Jobs that train a model save it to the output directory as _model.json.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lintel.llm import (
    contamination,
    language,
    sharding,
    simhash,
    substrings,
    tokens,
    warc,
)
from lintel.llm.decision_list import fit_decision_list
from lintel.llm.frames import stored
from lintel.llm.licenses import load_license_catalogue, scan_licenses
from lintel.llm.model_files import load_model, save_model
from lintel.llm.piece_model import PieceModel
from lintel.llm.rule_ensemble import fit_rule_ensemble
from lintel.llm.text_statistics import add_text_statistics
from lintel.session import build_session
from lintel.sources.warehouse import read_table

# Spark's readers skip names that begin with an underscore.
MODEL_FILE = "_model.json"


def _load_text_statistics(spark: SparkSession, docs: str) -> DataFrame:
    return add_text_statistics(read_table(spark, docs).select("doc_id", "text")).drop(
        "text"
    )


def licenses(
    spark: SparkSession, docs: str, output: str, catalogue: str | None = None
) -> None:
    """Detect licence texts and notices in each document. A catalogue directory can add licences."""
    scan_licenses(
        read_table(spark, docs), load_license_catalogue(spark, catalogue)
    ).write.parquet(output)


def languages(spark: SparkSession, labelled: str, docs: str, output: str) -> None:
    """Identify each document's language with a model trained on a table with lang labels."""
    model = language.fit_language_model(read_table(spark, labelled))
    language.identify_languages(read_table(spark, docs), model).write.parquet(output)
    save_model(spark, model, f"{output}/{MODEL_FILE}")


def score_quality(spark: SparkSession, docs: str, labels: str, output: str) -> None:
    """Fit a rule ensemble on quality labels, score all documents and print the rules."""
    stats_df = stored(_load_text_statistics(spark, docs), "statistics")
    model = fit_rule_ensemble(stats_df, read_table(spark, labels))
    model.transform(stats_df).write.parquet(output)
    save_model(spark, model, f"{output}/{MODEL_FILE}")
    print(model)


def judge_quality(spark: SparkSession, docs: str, labels: str, output: str) -> None:
    """Flag documents as kept or rejected by fixed and learned rules, with the rejection reason."""
    stats_df = stored(_load_text_statistics(spark, docs), "statistics")
    model = fit_decision_list(stats_df, read_table(spark, labels))
    model.transform(stats_df).write.parquet(output)
    save_model(spark, model, f"{output}/{MODEL_FILE}")


def apply_model(spark: SparkSession, docs: str, model_file: str, output: str) -> None:
    """Apply a saved language or quality model to new documents."""
    model = load_model(spark, model_file)
    if isinstance(model, language.LanguageModel):
        result = language.identify_languages(read_table(spark, docs), model)
    else:
        result = model.transform(_load_text_statistics(spark, docs))
    result.write.parquet(output)


def drop_near_duplicates(spark: SparkSession, docs: str, output: str) -> None:
    """Keep one document from each cluster of near duplicates."""
    simhash.drop_near_duplicates(read_table(spark, docs)).write.parquet(output)


def drop_repeats(spark: SparkSession, docs: str, output: str) -> None:
    """Remove duplicate passages that already appear in an earlier document."""
    substrings.drop_repeats(read_table(spark, docs)).write.parquet(output)


def decontaminate(spark: SparkSession, docs: str, benchmark: str, output: str) -> None:
    """Remove documents that contain an item from a benchmark table of item_id and text."""
    tables = read_table(spark, docs), read_table(spark, benchmark)
    contamination.drop_contaminated(*tables).write.parquet(output)


def encode(spark: SparkSession, docs: str, model_file: str, output: str) -> None:
    """Tokenize each document with a SentencePiece model and add its token ids."""
    tokens.encode(read_table(spark, docs), PieceModel.load(model_file)).write.parquet(
        output
    )


def shard(spark: SparkSession, docs: str, shards: str, output: str) -> None:
    """Write the documents to the given number of evenly sized shards."""
    topology = sharding.Topology.regular(int(shards))
    sharding.write_shards(
        sharding.assign_shards(read_table(spark, docs), topology), output
    )


def archive(spark: SparkSession, pages: str, output: str) -> None:
    """Write a table of page_id, url and html as WARC files."""
    warc.write_archives(read_table(spark, pages), output)


def normalise_archives(spark: SparkSession, archives: str, output: str) -> None:
    """Make gzipped WARC files seekable, index them and report any corrupt files."""
    report = warc.normalise_archives(spark, archives, output)
    report.where("damage IS NOT NULL").show(truncate=False)


JOBS = [
    licenses,
    languages,
    score_quality,
    judge_quality,
    apply_model,
    drop_near_duplicates,
    drop_repeats,
    decontaminate,
    encode,
    shard,
    archive,
    normalise_archives,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser("lintel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            is_required = param.default is param.empty
            subparser.add_argument(param.name if is_required else f"--{param.name}")
    args = vars(parser.parse_args(argv))
    args.pop("job")(spark or build_session(), **args)


if __name__ == "__main__":
    main()

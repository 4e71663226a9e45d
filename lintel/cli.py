"""Command-line interface with one subcommand per job.

A table is a catalog name, a Parquet path, or <output>/<name> for a table published by an earlier
job. Jobs use the home-sales recipe and schema by default.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lintel import housing
from lintel.boosting.search import SearchBudget
from lintel.boosting.settings import FAMILIES, LEAFWISE, BoosterSettings, ModelFamily
from lintel.operators.baselines import baseline_leaderboard
from lintel.operators.columns import NUMBER, SchemaError, columns_of_kind
from lintel.operators.feeds import CHANGE_KIND, feed_schema
from lintel.operators.inflation import variance_inflation
from lintel.operators.selection import suggest_drop_list
from lintel.plans import (
    cleaning,
    exploration,
    loading,
    preparation,
    scoring,
    stacking,
    training,
)
from lintel.plans.experiment import Experiment
from lintel.plans.recipe import Recipe
from lintel.session import build_session
from lintel.sources.exports import Source
from lintel.sources.files import read_json
from lintel.sources.warehouse import read_table
from lintel.streaming import (
    fill_statistics,
    ingest,
    labels,
    monitoring,
    serving,
    upsert,
)
from lintel.streaming.messages import read_feed
from lintel.streaming.salts import Salts
from lintel.streaming.sinks import StreamOptions

_TABLE_OPTIONS = {
    "--recipe": {"help": "a JSON file with the recipe for another kind of table"},
    "--schema": {"help": "the labelled table's columns as DDL, the key first"},
}
_FAMILY_OPTIONS = {"--family": {"choices": list(FAMILIES), "default": LEAFWISE}}
_TREE_LIMIT_OPTIONS = {
    "--tree-limit": {"type": int, "help": "a ceiling on the trees of any model"}
}
_BUDGET_OPTIONS = {
    "--candidates": {
        "type": int,
        "default": SearchBudget.candidates,
        "help": "grid points to try",
    },
    "--seed": {
        "type": int,
        "default": SearchBudget.seed,
        "help": "decides which points are tried",
    },
    "--stratified": {
        "action": "store_true",
        "help": "try each setting's values equally often",
    },
    **_TREE_LIMIT_OPTIONS,
}
_INFER_SCHEMA_OPTIONS = {
    "--infer-schema": {
        "action": "store_true",
        "help": "take names and types from the input, turning CamelCase into snake_case",
    }
}
_CSV_OPTIONS = _INFER_SCHEMA_OPTIONS | {
    "--multiline": {"action": "store_true", "help": "quoted fields may span lines"}
}


def _reader_options(prefix: str) -> dict[str, dict]:
    return {
        f"--{prefix}format": {
            "help": "a file format or connector, such as csv, json, orc or jdbc"
        },
        f"--{prefix}option": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
        },
    }


_WAREHOUSE_OPTIONS = _INFER_SCHEMA_OPTIONS | _reader_options("")
_SOURCE_OPTIONS = {
    **_reader_options("train-"),
    **_reader_options("test-"),
    "--headings": {
        "help": "a JSON file that maps the sources' headings to the schema's names"
    },
}
_STREAM_OPTIONS = {
    "--interval": {
        "help": "keep running, with this time between batches, such as '1 minute'"
    },
    "--max-lateness": {
        "help": "drop later messages and bound the state, such as '15 days'"
    },
    "--files-per-batch": {"type": int, "help": "the most files to read in one batch"},
    "--copy-salts": {
        "type": int,
        "default": 1,
        "help": "thin out copies in this many places",
    },
}
_LABEL_HISTORY_OPTIONS = {
    "--label-history": {"help": "past label messages, to find and spread hot keys"}
}
_RECORD_HISTORY_OPTIONS = {
    "--record-history": {"help": "past record messages, to find and spread hot keys"}
}


@dataclass
class _JobContext:
    """Spark session and parsed CLI arguments, with helpers that build job inputs from them."""

    spark: SparkSession
    args: argparse.Namespace

    @cached_property
    def recipe(self) -> Recipe:
        path = self.args.recipe
        return Recipe.from_dict(read_json(self.spark, path)) if path else housing.RECIPE

    @cached_property
    def schema(self) -> StructType:
        return (
            StructType.fromDDL(self.args.schema)
            if self.args.schema
            else housing.LABELLED_SCHEMA
        )

    @property
    def family(self) -> ModelFamily:
        return FAMILIES[self.args.family]

    @property
    def settings(self) -> BoosterSettings:
        return self.family.settings.limited_to(self.args.tree_limit)

    @property
    def budget(self) -> SearchBudget:
        args = self.args
        return SearchBudget(
            args.candidates, args.tree_limit, args.seed, stratified=args.stratified
        )

    @property
    def options(self) -> StreamOptions:
        args = self.args
        return StreamOptions(
            args.interval, max_lateness=args.max_lateness, copy_salts=args.copy_salts
        )

    def salts(self, history_arg: str, default_salts: int = 1) -> Salts:
        if getattr(self.args, history_arg) is None:
            return Salts(default_salts)
        return Salts.measure(self.table(history_arg), self.recipe.key)

    def reader_options(self, arg_name: str) -> dict[str, str]:
        return dict(
            option.partition("=")[::2] for option in getattr(self.args, arg_name)
        )

    def source(self, split: str) -> Source:
        location = getattr(self.args, split)
        source_format = getattr(self.args, f"{split}_format")
        return Source(location, source_format, self.reader_options(f"{split}_option"))

    def table(self, arg_name: str) -> DataFrame:
        return read_table(self.spark, getattr(self.args, arg_name))

    def stacked(self) -> DataFrame:
        return preparation.validate_and_stack(
            self.recipe, self.table("train"), self.table("test")
        )

    def experiment(self) -> Experiment:
        return Experiment(self.table("train"), self.table("test"), self.recipe)

    def csv_inputs(self) -> loading.Inputs:
        return self._inputs(
            partial(loading.load_csv_files, multiline=self.args.multiline)
        )

    def warehouse_inputs(self) -> loading.Inputs:
        reader_kwargs = {
            "format": self.args.format,
            "options": self.reader_options("option"),
        }
        return self._inputs(partial(loading.load_warehouse_tables, **reader_kwargs))

    def record_stream(self) -> DataFrame:
        return self._stream(
            "records", [c for c in self.schema.names if c != self.recipe.label]
        )

    def label_stream(self) -> DataFrame:
        return self._stream("labels", [self.recipe.key, self.recipe.label])

    def _inputs(self, loader: Callable[..., loading.Inputs]) -> loading.Inputs:
        loader_args = (self.spark, self.args.train, self.args.test, self.recipe)
        if self.args.infer_schema:
            return loader(*loader_args, rename=housing.standard_name)
        return loader(*loader_args, self.schema)

    def _stream(self, arg_name: str, columns: Sequence[str]) -> DataFrame:
        landing_path = getattr(self.args, arg_name)
        schema = feed_schema(StructType([self.schema[name] for name in columns]))
        return read_feed(self.spark, landing_path, schema, self.args.files_per_batch)


_Job = Callable[[_JobContext], DataFrame | StreamingQuery]
_COMMANDS: dict[_Job, tuple[str, Mapping[str, dict]]] = {}


def _command(
    usage: str, options: Mapping[str, dict] | None = None
) -> Callable[[_Job], _Job]:
    """Register a subcommand. ``usage`` is its name followed by its positional argument names."""

    def register(job: _Job) -> _Job:
        _COMMANDS[job] = (usage, {**(options or {}), **_TABLE_OPTIONS})
        return job

    return register


@_command("load-csv train test output", _CSV_OPTIONS)
def _load_csv(run: _JobContext) -> DataFrame:
    """Load train and test CSV files into typed tables, quarantining invalid rows."""
    return (
        run.csv_inputs()
        .publish(run.args.output)
        .rejected.groupBy("origin", "reason")
        .count()
    )


@_command("load-warehouse train test output", _WAREHOUSE_OPTIONS)
def _load_warehouse(run: _JobContext) -> DataFrame:
    """Load raw train and test tables into typed tables, quarantining invalid rows."""
    published = run.warehouse_inputs().publish(run.args.output)
    return published.rejected.groupBy("origin", "reason").count()


@_command("explore train test output")
def _explore(run: _JobContext) -> DataFrame:
    """Write profile, correlation, box plot and missing-value reports for train and test."""
    train_df = run.table("train")
    test_df = run.table("test")
    return exploration.explore_tables(train_df, test_df, run.recipe, run.args.output)


@_command("suggest-drops train test")
def _suggest_drops(run: _JobContext) -> DataFrame:
    """List the features that are sparse, near-constant, weak or collinear."""
    df, recipe = run.stacked(), run.recipe
    features = recipe.features(df)
    flags_df = suggest_drop_list(
        df, run.table("train"), features, recipe.label, recipe.codes
    )
    return flags_df.where("suggested").drop("suggested")


@_command("prune train test output")
def _prune(run: _JobContext) -> DataFrame:
    """Write the union of train and test without drop-listed and near-constant features."""
    return cleaning.prune_columns(run.stacked(), run.recipe, run.args.output).report


@_command("impute train test output")
def _impute(run: _JobContext) -> DataFrame:
    """Write the imputed union of train and test, and report remaining missing values."""
    report_df = cleaning.impute_tables(
        run.stacked(), run.recipe, run.args.output
    ).report
    return report_df.where("missing_before > 0")


@_command("audit-levels train test records")
def _audit_levels(run: _JobContext) -> DataFrame:
    """List the categories in a stored feed that are unknown to the encoders, by frequency."""
    unknown_df = exploration.audit_levels(
        run.stacked(), run.table("records"), run.recipe
    )
    return unknown_df.orderBy("messages", ascending=False)


@_command("prepare train test output", {"--learn-from": {"choices": ["train", "all"]}})
def _prepare(run: _JobContext) -> DataFrame:
    """Write model-ready features and the fitted preprocessing state."""
    recipe = run.recipe.learning_from(run.args.learn_from or run.recipe.learn_from)
    train_df = run.table("train")
    test_df = run.table("test")
    prepared = preparation.prepare_features(train_df, test_df, recipe, run.args.output)
    return exploration.input_shapes(prepared.train, prepared.test, recipe.key)


@_command("train-from-files train test output", _CSV_OPTIONS | _BUDGET_OPTIONS)
def _train_from_files(run: _JobContext) -> DataFrame:
    """Tune, evaluate and export a model from raw CSV files."""
    tables = training.train_model(
        run.csv_inputs(), run.recipe, run.args.output, run.budget
    )
    return tables[training.METRICS]


@_command("train-and-export train test output", _WAREHOUSE_OPTIONS | _BUDGET_OPTIONS)
def _train_and_export(run: _JobContext) -> DataFrame:
    """Tune, evaluate and export a model from raw warehouse tables."""
    tables = training.train_model(
        run.warehouse_inputs(), run.recipe, run.args.output, run.budget
    )
    return tables[training.METRICS]


@_command(
    "train-from-sources train test output",
    _SOURCE_OPTIONS | _FAMILY_OPTIONS | _TREE_LIMIT_OPTIONS,
)
def _train_from_sources(run: _JobContext) -> DataFrame:
    """Train and export a model from sources in any format, including any extra columns."""
    args = run.args
    sources = (run.source("train"), run.source("test"))
    header_map = (
        read_json(run.spark, args.headings) if args.headings else housing.HEADER_MAPPING
    )
    tables = training.train_from_sources(
        run.spark,
        *sources,
        args.output,
        run.recipe,
        run.schema,
        header_map,
        run.settings,
    )
    return tables[training.METRICS]


@_command("stack train test output", _TREE_LIMIT_OPTIONS)
def _train_stack(run: _JobContext) -> DataFrame:
    """Train all three model families and export their best weighted ensemble."""
    members = {
        n: s.limited_to(run.args.tree_limit) for n, s in stacking.USUAL_MEMBERS.items()
    }
    with run.experiment() as experiment:
        return stacking.stack_models(experiment, run.args.output, members)[
            training.METRICS
        ]


@_command("score-stack model rows output")
def _score_stack(run: _JobContext) -> DataFrame:
    """Score raw rows with an exported stacked ensemble."""
    model = stacking.load_stack(run.spark, run.args.model)
    scored_df = scoring.publish_predictions(model, run.table("rows"), run.args.output)
    return scored_df.describe(scoring.PREDICTED_LABEL)


@_command("importance train test", _FAMILY_OPTIONS | _TREE_LIMIT_OPTIONS)
def _permutation_importance(run: _JobContext) -> DataFrame:
    """Rank the raw features by permutation importance on the holdout set."""
    with run.experiment() as experiment:
        return experiment.feature_importance(experiment.fit(run.settings)).orderBy(
            "place"
        )


@_command("inflation train")
def _variance_inflation(run: _JobContext) -> DataFrame:
    """Show the variance inflation factor (VIF) of each numeric feature."""
    train_df, recipe = run.table("train"), run.recipe
    features = [name for name in recipe.features(train_df) if name not in recipe.codes]
    return variance_inflation(train_df, columns_of_kind(train_df, NUMBER, features))


@_command("compare-models train test output", _BUDGET_OPTIONS)
def _compare_models(run: _JobContext) -> DataFrame:
    """Tune all three model families on the same split and rank them."""
    with run.experiment() as experiment:
        tables = training.compare_models(experiment, run.args.output, budget=run.budget)
    return tables[training.METRICS]


@_command("search train test output", _FAMILY_OPTIONS | _BUDGET_OPTIONS)
def _search(run: _JobContext) -> DataFrame:
    """Run a hyperparameter search for one model family. Rerun to resume if interrupted."""
    with run.experiment() as experiment:
        trials_df = training.random_search(
            experiment, run.args.output, run.family, run.budget
        )
    return trials_df.drop("fold_rmse").orderBy("place")


@_command(
    "refit train test search output",
    _FAMILY_OPTIONS | {"--keep-base": {"action": "store_true"}},
)
def _refit(run: _JobContext) -> DataFrame:
    """Refit and export the best model from a completed search."""
    args = run.args
    with run.experiment() as experiment:
        tables = training.refit_best(
            experiment, args.search, args.output, run.family, args.keep_base
        )
    return tables[training.SETTINGS]


@_command("retrain train test output", _FAMILY_OPTIONS | _TREE_LIMIT_OPTIONS)
def _retrain(run: _JobContext) -> DataFrame:
    """Train with a model family's default settings and replace the exported model."""
    with run.experiment() as experiment:
        return training.retrain(experiment, run.settings, run.args.output)[
            training.METRICS
        ]


@_command(
    "baselines train",
    {"--by": {"nargs": "*", "default": [], "help": "grouping columns"}},
)
def _baselines(run: _JobContext) -> DataFrame:
    """Evaluate global and per-group means as baseline predictors."""
    train_df = run.recipe.training_rows(run.table("train"))
    return baseline_leaderboard(
        train_df, run.recipe.key, run.recipe.target, run.args.by
    )


@_command("cross-validate train test", _FAMILY_OPTIONS | _TREE_LIMIT_OPTIONS)
def _cross_validate(run: _JobContext) -> DataFrame:
    """Run five-fold cross-validation on the labelled rows with a family's default settings."""
    with run.experiment() as experiment:
        return experiment.cross_validate(run.settings).orderBy("fold")


@_command("loss-curve train test output", _FAMILY_OPTIONS | _TREE_LIMIT_OPTIONS)
def _loss_curve(run: _JobContext) -> DataFrame:
    """Show the error after each tree. Trees are checkpointed, so a rerun resumes training."""
    with run.experiment() as experiment:
        return experiment.loss_curve(
            experiment.fit_resumably(run.settings, run.args.output)
        )


@_command("errors-by column train test", _FAMILY_OPTIONS | _TREE_LIMIT_OPTIONS)
def _errors_by(run: _JobContext) -> DataFrame:
    """Show the holdout error grouped by a column, highest RMSE first."""
    with run.experiment() as experiment:
        errors_df = experiment.errors_by(experiment.fit(run.settings), run.args.column)
    return errors_df.orderBy("rmse", ascending=False)


@_command("export-trees train test output", _TREE_LIMIT_OPTIONS)
def _export_trees(run: _JobContext) -> DataFrame:
    """Train all three families and write their trees as a table that any SQL engine can read."""
    settings = [
        family.settings.limited_to(run.args.tree_limit) for family in FAMILIES.values()
    ]
    with run.experiment() as experiment:
        nodes_df = training.export_model_trees(experiment, settings, run.args.output)
    return nodes_df.groupBy("model").count()


@_command("score model rows output")
def _score(run: _JobContext) -> DataFrame:
    """Score raw rows with an exported model."""
    scored_df = scoring.score_with_saved_model(
        run.args.model, run.table("rows"), run.args.output
    )
    return scored_df.describe(scoring.PREDICTED_LABEL)


@_command("merge-labels records labels output")
def _merge_labels(run: _JobContext) -> DataFrame:
    """Merge stored record and label feeds into the labelled table in the output directory."""
    feeds = run.table("records"), run.table("labels")
    merged = loading.merge_new_labels(*feeds, run.recipe, run.args.output)
    return merged.rows.groupBy(CHANGE_KIND).count()


@_command("stream-ingest landing output", _STREAM_OPTIONS)
def _stream_ingest(run: _JobContext) -> StreamingQuery:
    """Ingest labelled CSV files as they arrive in the landing directory."""
    args = run.args
    return ingest.ingest_csv(
        run.spark,
        args.landing,
        run.schema,
        args.output,
        run.options,
        args.files_per_batch,
    )


@_command("stream-prepare state records output", _STREAM_OPTIONS)
def _stream_prepare(run: _JobContext) -> StreamingQuery:
    """Transform streaming records into features using saved preprocessing state."""
    return serving.prepare_stream(
        run.record_stream(), run.args.state, run.args.output, run.options
    )


@_command("stream-score model records output", _STREAM_OPTIONS)
def _stream_score(run: _JobContext) -> StreamingQuery:
    """Score streaming records with an exported model."""
    return serving.score_stream(
        run.record_stream(), run.args.model, run.args.output, run.options
    )


@_command("stream-upsert initial records output", _STREAM_OPTIONS)
def _stream_upsert(run: _JobContext) -> StreamingQuery:
    """Upsert streaming records into a table, keeping the latest record per key."""
    stream_df = run.record_stream()
    initial_df = run.table("initial")
    return upsert.upsert_stream(
        stream_df, initial_df, run.recipe.key, run.args.output, run.options
    )


@_command("stream-fill-statistics by records output", _STREAM_OPTIONS)
def _stream_fill_statistics(run: _JobContext) -> StreamingQuery:
    """Incrementally update the recipe's imputation means and modes for one grouping column."""
    statistics = fill_statistics.FillStatistics.of(run.recipe.fills, run.args.by)
    return fill_statistics.track_fill_statistics(
        run.record_stream(), run.recipe.key, statistics, run.args.output, run.options
    )


@_command("stream-quality records output", _STREAM_OPTIONS)
def _stream_quality(run: _JobContext) -> StreamingQuery:
    """Report missing values, outliers and late arrivals per day."""
    stream_df = run.record_stream()
    return monitoring.track_daily_quality(
        stream_df, run.recipe, run.args.output, run.options
    )


@_command(
    "stream-labels records labels output",
    _STREAM_OPTIONS | _RECORD_HISTORY_OPTIONS | _LABEL_HISTORY_OPTIONS,
)
def _stream_labels(run: _JobContext) -> StreamingQuery:
    """Join streaming records with labels sent within 30 days."""
    streams = run.record_stream(), run.label_stream()
    salts = {
        "record_salts": run.salts("record_history", 4),
        "label_salts": run.salts("label_history"),
    }
    return labels.attach_label_stream(
        *streams, run.recipe, run.args.output, run.options, **salts
    )


@_command(
    "stream-errors predictions labels output", _STREAM_OPTIONS | _LABEL_HISTORY_OPTIONS
)
def _stream_errors(run: _JobContext) -> StreamingQuery:
    """Report the weekly error of stored predictions as ground-truth labels arrive."""
    inputs = run.label_stream(), run.table("predictions")
    salts = run.salts("label_history")
    return monitoring.track_errors(
        *inputs, run.recipe, run.args.output, run.options, salts
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("lintel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, (usage, options) in _COMMANDS.items():
        name, *positional_args = usage.split()
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name, kwargs in {
            **dict.fromkeys(positional_args, {}),
            **options,
        }.items():
            subparser.add_argument(arg_name, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, then print its batch summary or wait for its stream to terminate."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.job(_JobContext(spark or build_session(), args))
    except (SchemaError, FileNotFoundError) as error:
        parser.exit(1, f"lintel: {error}\n")
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        result.show(200, truncate=False)

"""Command-line interface. Run with `python -m cdrwatch <command>` or through spark-submit.

A command's positional parameters are its arguments and its keyword parameters are its options.
A SOURCE or SINK is `kafka://host:port/topic`, `parquet:<folder>` or a folder of text files.
The SINK `console:` shows the first ten messages of each batch.
"""

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cdrwatch.jobs import exports, intake, promotion, training
from cdrwatch.ml.forest import load_forest
from cdrwatch.operators import kmeans
from cdrwatch.operators.dashboard import CITY_POOL, WIDE_POOL, Placeholders
from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.forest import ForestSettings
from cdrwatch.operators.kmeans import DEFAULT_CENTRES, MAX_ITERATIONS, RESTARTS
from cdrwatch.operators.lloyd import Fit
from cdrwatch.plans.catalog import discover_queries
from cdrwatch.plans.clustering import ELBOW_KS
from cdrwatch.plans.inputs import Inputs, option_key, parse_utc_time
from cdrwatch.schema import DEFAULT_SEED, MINUTE_MS
from cdrwatch.session import build_session
from cdrwatch.sources.coordinates import parse_coordinates, read_coordinate_files
from cdrwatch.sources.lines import BLOCK_COLUMNS, read_line_files, stream_line_files
from cdrwatch.sources.mllib import read_mllib_centres, write_mllib_model
from cdrwatch.streaming import feed, learning, live_view, monitoring, scoring
from cdrwatch.streaming.runs import Run, await_queries
from cdrwatch.streaming.sequence import number_messages
from cdrwatch.streaming.topics import Topic

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function as a CLI command. Commands that take `run` are streaming jobs and return their queries."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _print_fit_summary(fit: Fit) -> None:
    print(
        f"{len(fit.sizes)} centres on {fit.n_rows} records: cost {fit.cost:.6g}, threshold {fit.max_error:.6g}"
    )


def _read_messages(spark: SparkSession, source: str) -> DataFrame:
    return Topic.parse(source).read(spark).drop(*BLOCK_COLUMNS)


def _read_messages_with_ids(
    spark: SparkSession, source: str, id_column: str = "message_id"
) -> DataFrame:
    return Topic.parse(source).read(spark, id_column)


@command
def queries():
    """List the named queries."""
    for name, function in discover_queries().items():
        print(f"{name}: {inspect.getdoc(function)}")


@command
def query(
    spark, name, data_dir, *, output="", model="", candidate="", holdout_start=""
):
    """Run a named query on the tables in DATA_DIR and show the result or write it to a new Parquet table.

    Reports use the stored --model (v1) and compare it with --candidate (v2). The holdout set starts at --holdout-start.
    """
    if name not in discover_queries():
        raise SystemExit(f"No query named {name!r}; see the `queries` command")
    for option, value in {
        "model": model,
        "candidate": candidate,
        "holdout_start": holdout_start,
    }.items():
        if value:
            spark.conf.set(option_key(option), value)
    result_df = discover_queries()[name](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


@command
def load(spark, files, table, rejects):
    """Validate daily text files and load them into a typed table partitioned by date."""
    intake.load_files(intake.read_source_files(spark, files, table), table, rejects)


@command
def archive(spark, files, data_dir, rejects):
    """Append daily text files to the archive that the named queries read, skipping lines already archived."""
    table = Inputs(spark, data_dir).path("cdr_records")
    print(
        f"{intake.archive_files(intake.read_source_files(spark, files, table), table, rejects)} records added"
    )


@command
def merge(spark, files, table, rejects, *, data_dir=""):
    """Upsert daily text files and their corrections into a table, with --data-dir's archive as the oldest source."""
    lines = intake.read_source_files(spark, files, table)
    if data_dir:
        intake.merge_archive(Inputs(spark, data_dir).table("cdr_records"), table)
    intake.merge_files(lines, table, rejects)


@command
def train_kmeans(
    spark,
    files,
    model,
    *,
    k=DEFAULT_CENTRES,
    max_iterations=MAX_ITERATIONS,
    restarts=RESTARTS,
    seed=DEFAULT_SEED,
    rejects="",
):
    """Train the distance detector on daily text files and save it. Rejects go to MODEL/rejects by default."""
    lines = read_line_files(spark, files)
    settings = {"max_iterations": max_iterations, "restarts": restarts}
    _print_fit_summary(
        training.train_distance_detector(
            lines, model, rejects or f"{model}/rejects", k, seed, **settings
        )
    )


@command
def elbow(
    spark,
    data_dir,
    *,
    ks=",".join(map(str, ELBOW_KS)),
    max_iterations=MAX_ITERATIONS,
    seed=DEFAULT_SEED,
):
    """Show the k-means cost on the archive for each value of k."""
    k_values = sorted({int(k) for k in ks.split(",")})
    costs = kmeans.compute_elbow_curve(
        Inputs(spark, data_dir).points(), k_values, max_iterations, seed
    )
    costs.drop("centres").show(len(k_values))


@command
def promote(
    spark,
    files,
    data_dir,
    rejects,
    *,
    k=DEFAULT_CENTRES,
    max_iterations=MAX_ITERATIONS,
    seed=DEFAULT_SEED,
):
    """Train on daily text files and register the model if it outperforms the current one on the newest file."""
    lines = read_line_files(spark, files)
    inputs = Inputs(spark, data_dir)
    for result in promotion.promote_if_better(
        lines, inputs, rejects, k, max_iterations, seed
    ):
        print(
            f"{result.role} {result.name}: cost {result.holdout_cost:.6g}{', chosen' * result.chosen}"
        )


@command
def train_forest(
    spark,
    files,
    folder,
    *,
    features="",
    trees=ForestSettings.trees,
    max_depth=ForestSettings.max_depth,
    max_bins=ForestSettings.max_bins,
    min_leaf_rows=ForestSettings.min_leaf_rows,
    fraction=ForestSettings.fraction,
    tried_features=ForestSettings.tried_features,
    subtree_rows=ForestSettings.subtree_rows,
    seed=DEFAULT_SEED,
):
    """Train the forest detector on daily text files and save it to FOLDER/model.

    With the default features (total and hour), also classify the files and print the class counts.
    Use --features to train on other columns.
    """
    settings = ForestSettings(
        trees,
        max_depth,
        max_bins,
        min_leaf_rows,
        fraction,
        tried_features,
        subtree_rows,
    )
    lines = read_line_files(spark, files)
    if features:
        paths = f"{folder}/model", f"{folder}/rejects"
        model = training.train_feature_forest(
            lines, *paths, features.split(","), settings, seed
        )
        print(f"Trained on {model.n_real} lines")
        return
    result = training.train_forest_detector(lines, folder, settings, seed)
    n_anomalous, n_normal = (result.class_counts.get(label, 0) for label in (0, 1))
    print(
        f"{result.n_scored} lines scored: {n_anomalous} in class 0 (anomalous), {n_normal} in class 1"
    )


@command
def train_channels(spark, data_dir, model, *, k=DEFAULT_CENTRES, seed=DEFAULT_SEED):
    """Train and save the distance detector on the archive's five channels and hour, normalised to a common scale."""
    _print_fit_summary(
        training.train_channel_detector(
            Inputs(spark, data_dir).points(), model, k, seed
        )
    )


@command
def train_daily(spark, data_dir, folder, *, k=DEFAULT_CENTRES, seed=DEFAULT_SEED):
    """Train and save a detector for each date in the archive that doesn't have one yet."""
    training.train_daily_detectors(
        Inputs(spark, data_dir).points(), folder, k, seed
    ).drop("centres").show()


@command
def refine(spark, data_dir, model, folder, *, iterations=10):
    """Continue training a saved model on the archive and save it to FOLDER/model. Interrupted runs resume."""
    initial_model = DistanceModel.load(spark, model)
    _print_fit_summary(
        training.refine_detector(
            Inputs(spark, data_dir).points(), initial_model, folder, iterations
        )
    )


@command
def import_model(spark, mllib_model, files, model):
    """Import an MLlib k-means model trained on (total, hour) and calibrate its threshold on daily text files."""
    imported = DistanceModel.from_centres(read_mllib_centres(spark, mllib_model))
    _print_fit_summary(
        training.calibrate_detector(
            read_line_files(spark, files), imported, model, f"{model}/rejects"
        )
    )


@command
def set_threshold(spark, model, threshold, new_model):
    """Save a copy of a model that flags errors above THRESHOLD."""
    DistanceModel.load(spark, model).with_threshold(float(threshold)).save(
        spark, new_model
    )


@command
def register_model(spark, model, data_dir, name, *, valid_from=""):
    """Register a saved model for live scoring, effective now or from --valid-from (ISO time, UTC by default)."""
    start_time = (
        parse_utc_time(valid_from)
        if valid_from
        else datetime.datetime.now(datetime.UTC)
    )
    training.register_detector(
        Inputs(spark, data_dir), name, DistanceModel.load(spark, model), start_time
    )


@command
def export_model(spark, data_dir, name, model):
    """Export a registered model to a model folder for use with other commands."""
    Inputs(spark, data_dir).registry[name].save(spark, model)


@command
def export_mllib(spark, model, folder, *, data_dir=""):
    """Export a model in MLlib format. MODEL is a model folder, or a registered model name if --data-dir is set."""
    detector = (
        Inputs(spark, data_dir).registry[model]
        if data_dir
        else DistanceModel.load(spark, model)
    )
    write_mllib_model(spark, detector, folder)


@command
def export_forest(spark, data_dir, forest):
    """Export the forest stored in DATA_DIR's tables to a model folder."""
    Inputs(spark, data_dir).forest().save(spark, forest)


@command
def score_archive(spark, data_dir, model, table, *, where="true"):
    """Score archived records matching --where into a table, fully overwriting the affected date partitions."""
    records = Inputs(spark, data_dir).table("cdr_records").filter(where)
    exports.score_archive(records, DistanceModel.load(spark, model), table)


@command
def classify_archive(spark, data_dir, forest, table, *, where="true"):
    """Classify archived records matching --where with a saved forest, overwriting the affected date partitions."""
    records = Inputs(spark, data_dir).table("cdr_records").filter(where)
    exports.classify_archive(records, load_forest(spark, forest), table)


@command
def sample(spark, data_dir, table, *, fraction=1.0, seed=DEFAULT_SEED):
    """Write a sample of the archive, drawn with replacement."""
    exports.write_bootstrap_sample(
        Inputs(spark, data_dir).table("cdr_records"), table, fraction, seed
    )


@command
def store_results(spark, data_dir, table):
    """Append published results to a typed table, skipping those it already contains."""
    exports.append_new_results(Inputs(spark, data_dir).table("result_messages"), table)


@command
def export_map(spark, data_dir, folder):
    """Write the published results as GeoJSON features, one per line."""
    inputs = Inputs(spark, data_dir)
    exports.export_map_features(
        inputs.table("result_messages"), inputs.table("grid_squares"), folder
    )


@command
def score(spark, run, source, sink, model, rejects):
    """Score live messages with a saved model and publish each as JSON."""
    detector = DistanceModel.load(spark, model)
    return scoring.score_live(
        _read_messages(spark, source), detector, Topic.parse(sink), rejects, run
    )


@command
def score_forest(spark, run, source, sink, forest, rejects):
    """Score live messages with a saved forest and publish each as JSON."""
    detector = load_forest(spark, forest)
    return scoring.score_live_with_forest(
        _read_messages(spark, source), detector, Topic.parse(sink), rejects, run
    )


@command
def score_rollover(spark, run, source, sink, data_dir, rejects):
    """Score each live message with the registered model that was active at its arrival time."""
    load_registry = Inputs(spark, data_dir).load_registry
    return scoring.score_live_with_rollover(
        _read_messages(spark, source), load_registry, Topic.parse(sink), rejects, run
    )


@command
def detect(spark, run, files, source, sink, model, rejects):
    """Train on daily text files unless MODEL exists, then score live messages with it."""
    lines = read_line_files(spark, files)
    messages = _read_messages(spark, source)
    return learning.train_and_score(
        lines, messages, model, Topic.parse(sink), rejects, run
    )


@command
def live(spark, run, source, results, model, data_dir, folder, *, side="both"):
    """Score live messages into the RESULTS topic and build the dashboard's table and map from it in FOLDER.

    Square coordinates come from DATA_DIR's grid. Use --side scoring or --side dashboard to run each stage separately.
    """
    topic = Topic.parse(results)
    grid = Inputs(spark, data_dir).table("grid_squares")
    if side == "dashboard":
        return live_view.start_live_view(
            topic.from_start().read(spark, "result_id"), grid, folder, run
        )
    messages = _read_messages_with_ids(spark, source)
    detector = DistanceModel.load(spark, model)
    if side == "scoring":
        return scoring.score_live(
            messages, detector, topic, f"{folder}/rejects", run, with_ids=True
        )
    if side != "both":
        raise SystemExit("--side is scoring, dashboard or both")
    return live_view.start_scoring_and_live_view(
        messages, detector, topic, grid, folder, run
    )


@command
def retrain(
    spark, run, source, model, folder, *, sink="", every_minutes=60, history_periods=24
):
    """Score live messages, starting with MODEL and periodically retraining on recent messages."""
    detector = DistanceModel.load(spark, model)
    topic = Topic.parse(sink) if sink else None
    messages = _read_messages_with_ids(spark, source)
    return learning.retrain_and_swap(
        messages,
        detector,
        folder,
        run,
        every_minutes * MINUTE_MS,
        history_periods,
        topic,
    )


@command
def backfill(spark, run, files, sink, model, rejects, *, files_per_batch=1):
    """Score the archived text files that match a pattern and haven't been scored yet, then stop."""
    lines = stream_line_files(spark, files, files_per_batch)
    runner = Run(run.checkpoint, until_caught_up=True)
    return scoring.backfill(
        lines, DistanceModel.load(spark, model), Topic.parse(sink), rejects, runner
    )


@command
def preview(spark, run, files, model):
    """Print the first ten scored lines of each text file as it arrives."""
    detector = DistanceModel.load(spark, model)
    return scoring.preview(
        stream_line_files(spark, files),
        detector,
        lambda batch_df, _: batch_df.show(),
        run,
    )


@command
def update_centres(spark, run, files, model, table):
    """Incrementally update a model's cluster centres as each text file arrives."""
    return learning.update_centres(
        stream_line_files(spark, files), DistanceModel.load(spark, model), table, run
    )


@command
def quarantine(spark, run, source, table):
    """Write live messages that can't be scored to a quarantine table, with their rejection reasons."""
    return scoring.quarantine(_read_messages(spark, source), table, run)


@command
def sequence(spark, run, source, table):
    """Assign consecutive sequence numbers to valid live messages."""
    return number_messages(_read_messages_with_ids(spark, source), table, run)


@command
def drop_repeats(spark, run, source, table):
    """Deduplicate live records, keeping the first occurrence of each."""
    return feed.first_occurrences(_read_messages_with_ids(spark, source), table, run)


@command
def dashboard(spark, run, source, wide_positions, city_positions, table, *, sink=""):
    """Convert the result topic to dashboard messages with sequence numbers and placeholder coordinates."""
    lines = read_coordinate_files(
        spark, {WIDE_POOL: wide_positions, CITY_POOL: city_positions}
    )
    placeholders = Placeholders.load(parse_coordinates(lines))
    topic = Topic.parse(sink) if sink else None
    return feed.dashboard_feed(
        _read_messages_with_ids(spark, source, "result_id"),
        placeholders,
        table,
        run,
        topic,
    )


@command
def latest(spark, run, source, table):
    """Maintain a table of the latest eleven messages from the result topic."""
    return feed.latest_results(
        _read_messages_with_ids(spark, source, "result_id"), table, run
    )


@command
def hourly(spark, run, source, model, table):
    """Aggregate hourly activity and anomaly counts for each square."""
    return monitoring.hourly_anomalies(
        _read_messages(spark, source), DistanceModel.load(spark, model), table, run
    )


@command
def district_alerts(spark, run, source, model, data_dir, folder):
    """Record the one-hour sliding windows in which a district has at least three anomalies."""
    grid = Inputs(spark, data_dir).table("grid_squares")
    return monitoring.district_alerts(
        _read_messages(spark, source),
        DistanceModel.load(spark, model),
        grid,
        folder,
        run,
    )


@command
def incidents(spark, run, source, model, table):
    """Group each square's anomalies into incidents and write them to a table."""
    return monitoring.incidents(
        _read_messages(spark, source), DistanceModel.load(spark, model), table, run
    )


@command
def square_status(
    spark, run, source, model, table, *, buckets=monitoring.SQUARE_BUCKETS
):
    """Maintain a table of each square's latest state."""
    messages = _read_messages_with_ids(spark, source)
    return monitoring.square_status(
        messages, DistanceModel.load(spark, model), table, run, buckets
    )


@command
def feed_health(spark, run, source, table):
    """Track hourly volume, invalid messages and latency for the live topic."""
    return monitoring.feed_health(_read_messages(spark, source), table, run)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("cdrwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name == "run":
                subparser.add_argument(
                    "--checkpoint",
                    required=True,
                    help="where the job keeps its progress",
                )
                subparser.add_argument(
                    "--until-caught-up",
                    action="store_true",
                    help="stop when nothing is left",
                )
                subparser.add_argument(
                    "--interval", default=Run.interval, help="default: %(default)s"
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                option = f"--{parameter.name.replace('_', '-')}"
                default = parameter.default
                subparser.add_argument(
                    option,
                    default=default,
                    type=type(default),
                    help="default: %(default)r",
                )
            elif parameter.name != "spark":
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    function = COMMANDS[arguments.pop("command")]
    parameters = inspect.signature(function).parameters
    if "spark" in parameters:
        arguments["spark"] = build_session()
    if "run" in parameters:
        runner = Run(
            *(
                arguments.pop(name)
                for name in ("checkpoint", "until_caught_up", "interval")
            )
        )
        await_queries(function(run=runner, **arguments))
    else:
        function(**arguments)

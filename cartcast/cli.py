"""Run any job from the command line: ``python -m cartcast JOB INPUT_DIR OUTPUT_DIR``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartcast.affinity import (
    itemsets,
    network,
    pairs,
    recommendations,
    shoppers,
    substitutes,
)
from cartcast.audits import histories, integrity
from cartcast.evaluation import baseline_quality, diagnostics, model_quality, replay
from cartcast.features import candidates, exchange, history, orders, purchases, rewind
from cartcast.ingest import (
    catalog_history,
    deliveries,
    files,
    order_merge,
    stats_refresh,
)
from cartcast.insights import buy_again, categories, habits, reorder_rates
from cartcast.models import (
    baseline,
    comparison,
    expected_f1,
    explanations,
    inputs,
    next_order,
    no_reorder,
    scoring,
    splits,
    tuning,
    validation,
)
from cartcast.plans import prediction, rehearsal, retraining, warehouse
from cartcast.session import build_session
from cartcast.sources.tables import write_table
from cartcast.streaming import assembly, counts, ingest, predictions, timeline
from cartcast.streaming.runner import Pace
from cartcast.workspace import scratch_scope

JOBS = (
    # end-to-end pipelines
    prediction.predict_test_baskets,
    retraining.retrain,
    rehearsal.score_prediction_file,
    warehouse.rebuild_named_tables,
    # ingestion
    files.ingest_csv_folder,
    catalog_history.product_catalog_history,
    deliveries.rejected_csv_lines,
    deliveries.load_orders_csv,
    deliveries.load_basket_lines_csv,
    deliveries.load_catalog_csv,
    order_merge.merge_order_deliveries,
    stats_refresh.refresh_user_product_stats,
    # audits
    histories.order_sequence_audit,
    histories.reordered_flag_audit,
    integrity.integrity_audit,
    # features
    candidates.model_table,
    rewind.rewound_model_table,
    exchange.import_model_table,
    exchange.model_table_json_import,
    history.user_product_features,
    history.user_features,
    history.product_features,
    orders.user_order_stats,
    orders.order_timeline,
    orders.history_totals,
    purchases.user_product_stats,
    # models
    baseline.baseline_score_buckets,
    baseline.baseline_cutoff_sweep,
    baseline.baseline_test_baskets,
    baseline.calibrate_scores,
    baseline.product_demand_forecast,
    comparison.feature_importance,
    comparison.feature_group_ablation,
    comparison.compare_classifiers,
    expected_f1.expected_f1_baskets,
    expected_f1.model_expected_f1_baskets,
    explanations.explain_predictions,
    inputs.feature_medians,
    inputs.feature_vectors,
    next_order.next_basket_size,
    next_order.next_order_gap,
    no_reorder.no_reorder_chance,
    scoring.train_model,
    scoring.score_stored,
    scoring.score_with_saved_model,
    splits.user_holdout_split,
    tuning.tune_reorder_model,
    validation.tune_model_cutoff,
    validation.validation_scores,
    validation.out_of_fold_scores,
    # evaluation
    baseline_quality.mean_order_f1_sweep,
    baseline_quality.held_out_coverage,
    baseline_quality.f1_confidence_interval,
    model_quality.model_score_buckets,
    model_quality.model_order_f1_sweep,
    model_quality.model_error_slices,
    model_quality.model_gain_interval,
    diagnostics.null_profile,
    diagnostics.feature_auc,
    diagnostics.feature_correlations,
    diagnostics.train_test_drift,
    diagnostics.candidate_recency_curve,
    replay.buy_again_ranking_quality,
    replay.rolling_backtest,
    # reports
    buy_again.buy_again_top10,
    buy_again.top_reordered_per_aisle,
    categories.category_reorder_rollup,
    categories.approx_buyer_reach,
    habits.repurchase_intervals,
    habits.repurchase_survival,
    habits.purchase_streaks,
    habits.reorder_reminders,
    reorder_rates.reorder_rate_drivers,
    # affinity
    itemsets.frequent_product_sets,
    network.product_families,
    network.product_centrality,
    pairs.product_pair_rules,
    pairs.approx_heavy_pairs,
    recommendations.first_time_recommendations,
    shoppers.similar_shoppers,
    shoppers.shopper_segments,
    substitutes.product_substitutes,
    # streaming
    assembly.stream_basket_assembly,
    counts.stream_product_counts,
    counts.stream_user_product_state,
    ingest.stream_ingest_files,
    predictions.stream_basket_predictions,
    timeline.stream_order_timeline,
)

# CLI options passed through unchanged to jobs as keyword arguments.
_OPTIONS = {
    "run_dir": {
        "help": "the folder of a run's prediction file, whose model is to be used"
    },
    "tune_trees": {
        "action": "store_true",
        "help": "cross-validate the trees' parameters",
    },
    "skip_unmatched": {
        "action": "store_true",
        "help": "list and skip files that name no table",
    },
}


def _accepts_parameter(job: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(job).parameters


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartcast", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        command.set_defaults(job=job)
        command.add_argument("input_dir", help="the folder to read")
        command.add_argument("output_dir", help="the folder that receives the results")
        command.add_argument(
            "--show", type=int, default=0, metavar="N", help="print N result rows"
        )
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_setting,
            metavar="KEY=VALUE",
            help="a Spark or cartcast setting; may be repeated",
        )
        if _accepts_parameter(job, "single_file"):
            command.add_argument(
                "--many-files",
                action="store_true",
                help="write the CSV output in parallel parts",
            )
        if _accepts_parameter(job, "pace"):
            command.add_argument(
                "--files-per-batch", type=int, help="the most files in one batch"
            )
            command.add_argument(
                "--poll-interval", help="keep looking for files, this often"
            )
        for name, kwargs in _OPTIONS.items():
            if _accepts_parameter(job, name):
                command.add_argument(f"--{name.replace('_', '-')}", **kwargs)
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run the selected job.

    If the job does not write its own output, save the result to a table named after the job.
    """
    job = arguments.job
    options = {
        name: getattr(arguments, name)
        for name in _OPTIONS
        if _accepts_parameter(job, name)
    }
    if _accepts_parameter(job, "single_file"):
        options["single_file"] = not arguments.many_files
    if _accepts_parameter(job, "pace"):
        options["pace"] = Pace(arguments.files_per_batch, arguments.poll_interval)
    if _accepts_parameter(job, "output_dir"):
        return job(spark, arguments.input_dir, arguments.output_dir, **options)
    result = job(spark, arguments.input_dir, **options)
    return write_table(result, arguments.output_dir, job.__name__)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    session = build_session(f"cartcast {arguments.job.__name__}", dict(arguments.conf))
    with session as spark, scratch_scope(spark):
        result = run(spark, arguments)
        if arguments.show:
            result.show(arguments.show)

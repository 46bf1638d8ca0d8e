"""Command-line interface with one subcommand per job and one flag per job parameter."""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from strandline.jobs import (
    cohort,
    community,
    functional,
    maps,
    profiles,
    reads,
    updates,
    variants,
)
from strandline.plans.export import available_plans, export_plan
from strandline.runtime import SESSION_DEFAULTS
from strandline.streaming import profiles as profile_streams
from strandline.streaming import reads as read_streams
from strandline.streaming import variants as variant_streams

JOBS = (
    cohort.select_cohort,
    read_streams.ingest_fastq,
    reads.report_quality,
    reads.clean_reads,
    reads.trim_reads,
    reads.preprocess_uploads,
    reads.split_reads,
    reads.archive_reads,
    profiles.profile_taxa,
    profiles.profile_species,
    profiles.merge_profiles,
    profiles.build_matrix,
    profiles.import_matrices,
    community.export_observations,
    community.export_heatmap,
    community.export_species_table,
    community.find_differential_species,
    community.analyze_matrices,
    community.fit_gapped_matrices,
    community.compare_communities,
    community.compare_pooled_studies,
    maps.map_communities,
    maps.place_samples,
    community.community_workflow,
    updates.update_profiles,
    updates.update_distances,
    functional.assemble_contigs,
    functional.predict_proteins,
    functional.annotate_proteins,
    functional.find_domains,
    functional.annotate_assemblies,
    functional.find_species_functions,
    functional.quantify_functions,
    functional.functional_workflow,
    variants.prepare_variants,
    variants.rank_phenotypes,
    variants.encode_variants,
    variants.sweep_tree_counts,
    variants.compare_classifiers,
    variants.train_scorer,
    variants.score_uncertain,
    read_streams.stream_quality,
    read_streams.stream_cleaning,
    read_streams.stream_species,
    profile_streams.stream_profiles,
    variant_streams.stream_scores,
    export_plan,
)


def _get_job_parameters(job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, kind: type, default: object
) -> None:
    if kind is bool:
        options = {"action": "store_true"}
    elif typing.get_origin(kind) is Sequence:
        options = {"type": typing.get_args(kind)[0], "nargs": "+"}
    else:
        options = {"type": kind}
    if default is inspect.Parameter.empty:
        options |= {"required": True}
    else:
        options |= {"default": default, "help": "default: %(default)s"}
    parser.add_argument(f"--{name.replace('_', '-')}", **options)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form KEY=VALUE")
    return key, value


def _format_plan_list() -> str:
    entries = [
        f"  {name}\n      {inspect.getdoc(plan)}"
        for name, plan in available_plans().items()
    ]
    return "\n".join(["plans:", *entries])


def build_parser(
    program: str, description: str, jobs: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build a parser with subcommands, flags and help text derived from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in jobs:
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
            epilog=_format_plan_list() if job is export_plan else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_flag(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_flag(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _resolve_argument(parameter: inspect.Parameter, parsed_args: dict) -> object:
    param_type = parameter.annotation
    if dataclasses.is_dataclass(param_type):
        return param_type(
            **{
                field.name: parsed_args[field.name]
                for field in dataclasses.fields(param_type)
            }
        )
    return parsed_args[parameter.name]


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, start a Spark session and run the selected job."""
    parsed_args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strandline").setLevel(logging.INFO)
    job = parsed_args["job"]
    spark_conf = SESSION_DEFAULTS | dict(parsed_args["conf"])
    spark = (
        SparkSession.builder.appName(f"strandline {job.__name__}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    job(
        spark,
        **{
            parameter.name: _resolve_argument(parameter, parsed_args)
            for parameter in _get_job_parameters(job)
        },
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from `JOBS` selected on the command line."""
    run(
        build_parser(
            "strandline", "Metagenomics and variant analytics on Spark.", JOBS
        ),
        argv,
    )

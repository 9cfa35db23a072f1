"""Command-line interface for indexing and searching folders and running batch and streaming jobs."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from phrasewell.operators import search
from phrasewell.operators.index import TextIndex
from phrasewell.operators.posting_lists import INDEX_STYLES, PREVIEW_LINES
from phrasewell.operators.reports import PAGE_DOCUMENTS
from phrasewell.plans import engine
from phrasewell.plans.registry import JOBS, run_job
from phrasewell.scale.snapshots import snapshot
from phrasewell.session import create_session
from phrasewell.sources import tables
from phrasewell.sources.index_store import IndexStore
from phrasewell.streaming import alerts, answers, indexing, traffic

# Stream name -> (job class, constructor dependency besides the job directory, source names).
STREAMING_JOBS = {
    "answers": (answers.AnswerQueries, "index", ["queries"]),
    "index": (indexing.UpdateIndex, "store", ["changes"]),
    "terms": (indexing.TrackTerms, None, ["files"]),
    "alerts": (alerts.SearchAlerts, "searches", ["changes"]),
    "late-answers": (alerts.LateAnswers, "index", ["queries", "changes"]),
    "trending": (traffic.TrendingPhrases, None, ["queries"]),
    "health": (traffic.QueryHealth, "index", ["queries"]),
    "sessions": (traffic.QuerySessions, None, ["queries"]),
}
STREAM_SOURCES = {
    "queries": tables.QUERY_LOG,
    "changes": tables.FILE_CHANGES,
    "files": tables.CORPUS_FILES,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("phrasewell").setLevel(logging.INFO)
    if arguments.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:<28} {_get_doc_summary(job)}")
        return 0
    try:
        arguments.action(create_session(), arguments)
    except (
        search.BadQuery,
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Index a folder of text files, write the five reports and run searches."""
    folders = arguments.input_dir, arguments.output_dir
    searches_df = _searches(spark, arguments)
    summary_df = engine.run_engine(
        spark, *folders, searches_df, arguments.page_documents
    )
    _show_sorted(summary_df, "search_id")


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Search a folder of text files and write score sheets showing each calculation."""
    folders = arguments.input_dir, arguments.output_dir
    searches_df = _searches(spark, arguments)
    engine.report_searches(spark, *folders, searches_df)
    print(
        f"Wrote {arguments.output_dir}/score_sheets. These searches could not be answered:"
    )
    _show_sorted(search.find_invalid_queries(searches_df), "search_id")


def _run_index_text(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write only a folder's index as text, and print its term count and a preview."""
    index_text = engine.index_folder(
        spark, arguments.input_dir, arguments.output_dir, arguments.style
    )
    print(
        f"Wrote {index_text.n_terms} terms to {arguments.output_dir}/{engine.INDEX_TEXT}"
    )
    for row in sorted(index_text.first_lines(PREVIEW_LINES).collect()):
        print(row.line)


def _index(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Build and save a search index for a folder of text files."""
    index = TextIndex(engine.folder_documents(spark, arguments.input_dir))
    IndexStore(spark, arguments.index_dir).save(index)
    print(f"Saved {index.n_documents} documents with {index.vocabulary.n_rows} terms")


def _run_search(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Query a saved index and show the top results."""
    index = IndexStore(spark, arguments.index_dir).open()
    ranked_df = search.search_one(index, arguments.query)
    top_results = snapshot(ranked_df.filter(ranked_df["rank"] <= arguments.top))
    _show_sorted(top_results.rows, "rank")
    if arguments.explain:
        term_scores_df = search.explain_scores(
            index, _create_searches_df(spark, [arguments.query])
        )
        explanation_df = term_scores_df.join(
            top_results.lookup.drop("score"), "doc_id"
        ).drop("search_id", "query_text")
        _show_sorted(explanation_df, "rank", "term")


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge a table of file changes into a saved index and refresh its weights."""
    store = IndexStore(spark, arguments.index_dir)
    store.merge(tables.read_table(spark, tables.FILE_CHANGES.schema, arguments.changes))
    store.refresh()


def _run_sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Sync a saved index with a folder that has no change log."""
    actions_df = engine.sync_folder(spark, arguments.input_dir, arguments.index_dir)
    _show_sorted(actions_df.groupBy("action").count(), "action")


def _run_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact a saved index and list the tables it no longer uses."""
    store = IndexStore(spark, arguments.index_dir)
    store.compact()
    store.refresh()
    print("\n".join(store.unused_tables()))


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a built-in job on a folder of input tables and write its result as Parquet."""
    folder = f"{arguments.output_dir}/{arguments.name}"
    result_df = run_job(spark, arguments.name, arguments.data_dir, folder)
    n_rows = tables.write_table(result_df, f"{folder}/result").count()
    print(f"Wrote {n_rows} rows to {folder}/result")


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job_class, dependency, sources = STREAMING_JOBS[arguments.name]
    job_args = []
    if dependency == "searches":
        job_args.append(
            tables.read_table(spark, tables.SAVED_SEARCHES.schema, arguments.searches)
        )
    elif dependency:
        store = IndexStore(spark, arguments.index)
        job_args.append(store if dependency == "store" else store.open())
    streams = [
        STREAM_SOURCES[source].read_stream(
            spark, getattr(arguments, source), arguments.files_per_batch
        )
        for source in sources
    ]
    job = job_class(spark, arguments.job_dir, *job_args)
    job.start(*streams, every=arguments.every).awaitTermination()
    job.result().show()


def _searches(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if arguments.searches:
        return tables.read_table(
            spark, tables.SAVED_SEARCHES.schema, arguments.searches
        )
    return _create_searches_df(spark, arguments.query)


def _create_searches_df(spark: SparkSession, query_texts: list[str]) -> DataFrame:
    return spark.createDataFrame(
        list(enumerate(query_texts, start=1)), tables.SAVED_SEARCHES.schema
    )


def _show_sorted(df: DataFrame, *sort_cols: str) -> None:
    materialized = snapshot(df, bulk=True)
    materialized.rows.orderBy(*sort_cols).show(materialized.n_rows, truncate=False)


def _positive_int(value: str) -> int:
    if not value.isdecimal() or int(value) < 1:
        raise argparse.ArgumentTypeError(
            f"{value!r} is not a whole number of 1 or more"
        )
    return int(value)


def _get_doc_summary(obj: object) -> str:
    return obj.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="phrasewell", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action, *positional: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    run_parser = add_command("run", _run, "input_dir", "output_dir")
    run_parser.add_argument(
        "--page-documents",
        type=_positive_int,
        default=PAGE_DOCUMENTS,
        help="columns of a matrix page",
    )
    for command_parser in (
        run_parser,
        add_command("report", _run_report, "input_dir", "output_dir"),
    ):
        query_group = command_parser.add_mutually_exclusive_group()
        query_group.add_argument(
            "--query", action="append", default=[], help="a query; may be repeated"
        )
        query_group.add_argument(
            "--searches", help="a Parquet table of search_id and query_text"
        )
    add_command("index-text", _run_index_text, "input_dir", "output_dir").add_argument(
        "--style",
        choices=INDEX_STYLES,
        default="labels",
        help="'doc7: 1' or '7.txt: 0'",
    )

    add_command("index", _index, "input_dir", "index_dir")
    search_parser = add_command("search", _run_search, "index_dir", "query")
    search_parser.add_argument(
        "--top", type=_positive_int, default=search.PAGE_SIZE, help="results to show"
    )
    search_parser.add_argument(
        "--explain", action="store_true", help="show each word's share"
    )
    add_command("merge", _merge, "index_dir", "changes")
    add_command("sync", _run_sync, "input_dir", "index_dir")
    add_command("compact", _run_compact, "index_dir")

    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    job_parser = add_command("job", _run_job)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="one of those that 'jobs' lists"
    )
    job_parser.add_argument("data_dir")
    job_parser.add_argument("output_dir")

    stream_subparsers = add_command("stream", _run_stream).add_subparsers(
        dest="name", required=True
    )
    for name, (job_class, dependency, sources) in STREAMING_JOBS.items():
        stream_parser = stream_subparsers.add_parser(
            name, help=_get_doc_summary(job_class)
        )
        stream_parser.add_argument(
            "job_dir", help="where the job keeps its tables and its checkpoint"
        )
        for source in sources:
            stream_parser.add_argument(
                f"--{source}", required=True, help=f"where {source} arrive as Parquet"
            )
        if dependency:
            stream_parser.add_argument(
                "--searches" if dependency == "searches" else "--index", required=True
            )
        stream_parser.add_argument(
            "--every", help='keep running, with a batch every "1 minute", say'
        )
        stream_parser.add_argument("--files-per-batch", type=_positive_int)
    return parser

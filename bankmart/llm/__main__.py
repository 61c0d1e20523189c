"""Write one of the corpus reports as Parquet: ``python -m bankmart.llm REPORT DATA OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from bankmart.llm import queries
from bankmart.session import get_session

REPORTS = (
    queries.source_mix,
    queries.secret_scan,
    queries.language_id,
    queries.warc_revisits,
    queries.near_duplicates,
    queries.sentence_pieces,
    queries.exact_duplicates,
    queries.license_scan,
    queries.quality_rules,
    queries.substring_dedup,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report selected on the command line. Fail if the output directory already exists."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m bankmart.llm",
        description="\n".join(
            f"{name}: {report.__doc__}" for name, report in reports.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=reports, metavar="report", help="one of the names above"
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet or pages.parquet"
    )
    parser.add_argument("output", help="new folder for the report")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    reports[options.report](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()

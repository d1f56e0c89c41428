"""Run one corpus operator over a snapshot folder and write its result as a new Parquet table."""

import argparse
from collections.abc import Sequence

from carrel.llm import queries
from carrel.llm.revisits import resolve_revisits
from carrel.llm.warc import read_records
from carrel.session import build_session
from carrel.sources.folders import scratch_space

QUERIES = {
    "toxicity": queries.toxicity,
    "domain-mixing": queries.domain_mixing,
    "near-dedup": queries.near_dedup,
    "quality-ranking": queries.quality_ranking,
    "line-rules": queries.line_rules,
    "sharding": queries.sharding,
    "secret-scan": queries.secret_scan,
    "exact-dedup": queries.exact_dedup,
    "piece-encoding": queries.piece_encoding,
    "revisits": lambda spark, path: resolve_revisits(read_records(spark, path)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected query and clean up its intermediate tables."""
    parser = argparse.ArgumentParser(prog="carrel.llm", description=__doc__)
    parser.add_argument("run", choices=QUERIES)
    parser.add_argument(
        "--input",
        required=True,
        help="the snapshot folder, or for revisits the WARC files",
    )
    parser.add_argument(
        "--output", required=True, help="where to write; it must not exist yet"
    )
    args = parser.parse_args(argv)
    with scratch_space():
        QUERIES[args.run](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
